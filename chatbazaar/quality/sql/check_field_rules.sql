SELECT 'users.username' AS rule, id FROM users WHERE length(username) NOT BETWEEN 3 AND 50
UNION SELECT 'users.full_name', id FROM users WHERE length(full_name) NOT BETWEEN 1 AND 100
UNION SELECT 'users.email', id FROM users
WHERE length(email) > 100
    OR email NOT LIKE '_%@_%._%'
    OR email LIKE '%@%@%'
    OR regexp_matches(email, '[[:space:]]')
UNION SELECT 'chats.chat_type', id FROM chats WHERE chat_type NOT IN ('private', 'group')
UNION SELECT 'messages.content', id FROM messages WHERE content = ''
UNION SELECT 'marketplace_categories.name', id FROM marketplace_categories
WHERE length(name) NOT BETWEEN 1 AND 100
UNION SELECT 'marketplace_items.title', id FROM marketplace_items
WHERE length(title) NOT BETWEEN 1 AND 200
UNION SELECT 'marketplace_items.currency', id FROM marketplace_items WHERE length(currency) > 3
UNION SELECT 'marketplace_items.price', id FROM marketplace_items WHERE price <= 0
UNION SELECT 'marketplace_items.current_price', id FROM marketplace_items WHERE current_price <= 0
UNION SELECT 'marketplace_items.status', id FROM marketplace_items
WHERE status NOT IN ('active', 'sold', 'cancelled', 'pending')
