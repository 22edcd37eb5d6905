WITH gone_users AS (
    SELECT id FROM users WHERE id IN (SELECT user_id FROM api_requests WHERE kind = 'delete_user')
),
gone_chats AS (
    SELECT id FROM chats WHERE id IN (SELECT chat_id FROM api_requests WHERE kind = 'delete_chat')
),
gone_messages AS (
    SELECT DISTINCT id
    FROM messages
    WHERE id IN (SELECT message_id FROM api_requests WHERE kind = 'delete_message')
        OR sender_id IN (FROM gone_users)
        OR chat_id IN (FROM gone_chats)
),
gone_profiles AS (SELECT id FROM seller_profiles WHERE user_id IN (FROM gone_users)),
gone (table_name, row_key) AS (
    SELECT 'users', id::VARCHAR FROM gone_users
    UNION ALL SELECT 'chats', id::VARCHAR FROM gone_chats
    UNION ALL SELECT 'messages', id::VARCHAR FROM gone_messages
    UNION ALL SELECT 'seller_profiles', id::VARCHAR FROM gone_profiles
    UNION ALL
    SELECT 'marketplace_items', id::VARCHAR
    FROM marketplace_items
    WHERE seller_id IN (FROM gone_users)
        OR chat_id IN (FROM gone_chats)
        OR message_id IN (FROM gone_messages)
    UNION ALL
    SELECT 'chat_members', user_id || ':' || chat_id
    FROM chat_members
    WHERE user_id IN (FROM gone_users) OR chat_id IN (FROM gone_chats)
    UNION ALL
    SELECT 'seller_categories', seller_profile_id || ':' || category_id
    FROM seller_categories
    WHERE seller_profile_id IN (FROM gone_profiles)
)
SELECT *, 'deleted' AS effect FROM gone
UNION ALL
SELECT 'chats', id::VARCHAR, 'creator_cleared'
FROM chats
WHERE created_by IN (FROM gone_users) AND id NOT IN (FROM gone_chats)
