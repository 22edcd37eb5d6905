SELECT
    m.id,
    m.chat_id,
    m.sender_id,
    m.content,
    coalesce(m.message_type, 'text') AS message_type,
    m.sent_at,
    m.edited_at,
    m.is_deleted,
    u.sender
FROM (SELECT DISTINCT * FROM messages) m
LEFT JOIN (SELECT id, struct_pack(id, username, full_name, is_active) AS sender FROM users) u
    ON u.id = m.sender_id
