SELECT
    c.id AS chat_id,
    coalesce(nullif(c.name, ''), 'Chat Privado') AS chat_name,
    c.chat_type,
    count(m.id) AS total_messages,
    count(DISTINCT m.sender_id) AS unique_senders,
    min(m.sent_at) AS first_message_date,
    max(m.sent_at) AS last_message_date,
    c.created_at
FROM chats c
LEFT JOIN ({{sources/visible_messages}}) m ON m.chat_id = c.id
GROUP BY ALL
