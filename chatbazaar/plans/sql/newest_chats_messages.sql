WITH newest AS (
    SELECT id, (row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id))::INTEGER AS chat_position
    FROM chats
    QUALIFY chat_position <= 500
)
SELECT m.id AS message_id, m.chat_id, c.chat_position, m.sender_id, m.sent_at, m.content
FROM ({{sources/visible_messages}}) m
JOIN newest c ON c.id = m.chat_id
