SELECT
    u.id AS user_id,
    u.username,
    count(m.id) AS total_messages_sent,
    count(DISTINCT m.chat_id) AS chats_participated,
    max(m.sent_at) AS last_message_date,
    u.is_active,
    u.created_at
FROM users u
LEFT JOIN ({{sources/visible_messages}}) m ON m.sender_id = u.id
WHERE u.is_active
GROUP BY ALL
