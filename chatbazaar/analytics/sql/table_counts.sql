SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'chats', count(*) FROM chats
UNION ALL SELECT 'chat_members', count(*) FROM chat_members
UNION ALL SELECT 'messages', count(*) FROM messages
UNION ALL SELECT 'marketplace_categories', count(*) FROM marketplace_categories
UNION ALL SELECT 'marketplace_items', count(*) FROM marketplace_items
UNION ALL SELECT 'seller_profiles', count(*) FROM seller_profiles
UNION ALL SELECT 'seller_categories', count(*) FROM seller_categories
