WITH labels (kind, id, label) AS (
    SELECT 'get_user', id, username FROM users
    UNION SELECT 'get_chat', id, name FROM chats
    UNION SELECT 'get_message', id, content FROM messages
    UNION SELECT 'get_listing', id, title FROM marketplace_items
    UNION SELECT 'get_category', id, name FROM marketplace_categories
    UNION SELECT 'get_profile', id, display_name FROM seller_profiles
),
asked AS (
    SELECT
        request_id,
        kind,
        CASE kind
            WHEN 'get_user' THEN user_id
            WHEN 'get_chat' THEN chat_id
            WHEN 'get_message' THEN message_id
            WHEN 'get_listing' THEN item_id
            WHEN 'get_category' THEN category_id
            WHEN 'get_profile' THEN profile_id
        END AS wanted_id
    FROM api_requests
    WHERE kind IN ('get_user', 'get_chat', 'get_message', 'get_listing', 'get_category', 'get_profile')
)
SELECT a.request_id, a.kind, a.wanted_id, l.id IS NOT NULL AS found, l.label
FROM asked a
LEFT JOIN labels l ON l.kind = a.kind AND l.id = a.wanted_id
