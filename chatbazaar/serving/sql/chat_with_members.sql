SELECT
    c.id AS chat_id,
    c.name,
    c.chat_type,
    count(u.id) AS member_count,
    coalesce(
        list({'id': u.id, 'username': u.username, 'is_active': u.is_active} ORDER BY u.id)
            FILTER (u.id IS NOT NULL),
        []
    ) AS members
FROM chats c
LEFT JOIN chat_members m ON m.chat_id = c.id
LEFT JOIN users u ON u.id = m.user_id
GROUP BY 1, 2, 3
