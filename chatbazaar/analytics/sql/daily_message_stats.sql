SELECT
    m.sent_utc::DATE AS date,
    count(*) AS total_messages,
    count(DISTINCT m.sender_id) AS unique_users,
    count(DISTINCT m.chat_id) AS unique_chats,
    count(*) FILTER (c.id IS NULL OR c.chat_type = 'private') AS private_messages,
    count(*) FILTER (c.chat_type <> 'private') AS group_messages
FROM ({{sources/visible_messages}}) m
LEFT JOIN chats c ON c.id = m.chat_id
WHERE m.sent_at IS NOT NULL
GROUP BY ALL
