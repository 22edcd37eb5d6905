SELECT 'users' AS resource, id, username AS label, created_at AS occurred_at, NULL::DECIMAL(10, 2) AS price
FROM users
WHERE is_active
UNION ALL SELECT 'chats', id, name, created_at, NULL FROM chats
UNION ALL SELECT 'messages', id, content, sent_at, NULL FROM ({{sources/visible_messages}})
UNION ALL SELECT 'marketplace_items', id, title, created_at, price FROM marketplace_items
UNION ALL SELECT 'categories', id, name, created_at, NULL FROM marketplace_categories
UNION ALL SELECT 'sellers', id, display_name, created_at, NULL FROM seller_profiles
