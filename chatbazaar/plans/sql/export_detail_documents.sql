WITH posts AS (SELECT DISTINCT * FROM messages),
known AS (
    SELECT chat_id, u AS member, (row_number() OVER (PARTITION BY chat_id ORDER BY u.id) + 249) // 250 AS part
    FROM chat_members JOIN users u ON u.id = user_id
)
SELECT
    'chats' AS resource,
    id,
    coalesce(part, 1)::INTEGER AS part,
    coalesce(list(member ORDER BY member.id) FILTER (chat_id IS NOT NULL), []) AS members
FROM chats LEFT JOIN known ON chat_id = id
GROUP BY id, known.part
UNION ALL BY NAME
SELECT 'messages' AS resource, m.id, 1 AS part, if(u.id IS NULL, NULL, u) AS sender
FROM posts m LEFT JOIN users u ON u.id = sender_id
UNION ALL BY NAME
SELECT
    'marketplace_items' AS resource,
    i.id,
    1 AS part,
    if(u.id IS NULL, NULL, u) AS seller,
    if(m.id IS NULL, NULL, m) AS message
FROM marketplace_items i LEFT JOIN users u ON u.id = seller_id LEFT JOIN posts m ON m.id = message_id
UNION ALL BY NAME
SELECT
    'seller_profiles' AS resource,
    p.id,
    1 AS part,
    coalesce(list(c ORDER BY c.id) FILTER (c.id IS NOT NULL), []) AS categories
FROM seller_profiles p
LEFT JOIN seller_categories ON seller_profile_id = p.id
LEFT JOIN marketplace_categories c ON c.id = category_id
GROUP BY p.id
