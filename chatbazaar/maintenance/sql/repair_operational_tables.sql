WITH people AS (
    SELECT id, CASE
        WHEN id > least(min(id) OVER (PARTITION BY username), min(id) OVER (PARTITION BY email))
        THEN 'duplicate'
    END AS effect
    FROM users
),
kinds AS (
    SELECT id, CASE WHEN id > min(id) OVER (PARTITION BY name) THEN 'duplicate' END AS effect
    FROM marketplace_categories
),
user_ids AS (SELECT id FROM people WHERE effect IS NULL),
category_ids AS (SELECT id FROM kinds WHERE effect IS NULL),
chat_ids AS (SELECT id FROM chats),
posts AS (
    SELECT DISTINCT id, CASE
        WHEN sender_id NOT IN (FROM user_ids) OR chat_id NOT IN (FROM chat_ids) THEN 'orphan'
    END AS effect
    FROM messages
),
listings AS (
    SELECT id, CASE
        WHEN id > min(id) OVER (PARTITION BY message_id) THEN 'duplicate'
        WHEN message_id NOT IN (SELECT id FROM posts WHERE effect IS NULL)
            OR seller_id NOT IN (FROM user_ids) OR chat_id NOT IN (FROM chat_ids) THEN 'orphan'
        WHEN category_id IS NOT NULL AND category_id NOT IN (FROM category_ids) THEN 'cleared'
    END AS effect
    FROM marketplace_items
),
profiles AS (
    SELECT id, CASE
        WHEN id > min(id) OVER (PARTITION BY user_id) THEN 'duplicate'
        WHEN user_id NOT IN (FROM user_ids) THEN 'orphan'
    END AS effect
    FROM seller_profiles
)
FROM (
    SELECT 'users' AS table_name, id::VARCHAR AS row_key, effect FROM people
    UNION ALL SELECT 'marketplace_categories', id::VARCHAR, effect FROM kinds
    UNION ALL SELECT 'messages', id::VARCHAR, effect FROM posts
    UNION ALL SELECT 'marketplace_items', id::VARCHAR, effect FROM listings
    UNION ALL SELECT 'seller_profiles', id::VARCHAR, effect FROM profiles
    UNION ALL
    SELECT 'chats', id::VARCHAR, 'cleared' FROM chats
    WHERE created_by IS NOT NULL AND created_by NOT IN (FROM user_ids)
    UNION ALL
    SELECT 'chat_members', user_id || ':' || chat_id, 'orphan' FROM chat_members
    WHERE user_id NOT IN (FROM user_ids) OR chat_id NOT IN (FROM chat_ids)
    UNION ALL
    SELECT 'seller_categories', seller_profile_id || ':' || category_id, 'orphan' FROM seller_categories
    WHERE seller_profile_id NOT IN (SELECT id FROM profiles WHERE effect IS NULL)
        OR category_id NOT IN (FROM category_ids)
)
WHERE effect IS NOT NULL
