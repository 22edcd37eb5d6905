WITH required AS (
    SELECT resource, unnest(fields) AS field
    FROM (
        VALUES
            ('users', ['id', 'username', 'email', 'full_name']),
            ('chats', ['id', 'chat_type']),
            ('messages', ['id', 'content', 'sender_id', 'chat_id']),
            ('marketplace_items', ['id', 'message_id', 'seller_id', 'chat_id', 'title', 'price']),
            ('categories', ['id', 'name']),
            ('sellers', ['id', 'user_id'])
    ) t (resource, fields)
)
SELECT
    resource,
    field,
    count(data) AS records,
    count(data) FILTER (coalesce(json_type(data, '$.' || field), 'NULL') = 'NULL') AS missing
FROM required
LEFT JOIN ({{sources/line_objects}}) USING (resource)
GROUP BY ALL
