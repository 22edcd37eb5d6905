SELECT
    line_no,
    CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN coalesce(resource, '') NOT IN (
            'users', 'chats', 'messages', 'marketplace_items', 'categories', 'sellers', 'chat_messages'
        ) THEN 'unknown_resource'
        WHEN data IS NULL THEN 'no_data'
        WHEN id IS NULL THEN 'no_id'
    END AS reason,
    line
FROM ({{sources/line_objects}})
WHERE reason IS NOT NULL
