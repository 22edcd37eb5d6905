SELECT
    m.id AS message_id,
    m.sender_id,
    m.chat_id,
    m.sent_at,
    CASE WHEN length(m.content) > 20 THEN substring(m.content, 1, 500) END AS draft_description
FROM ({{sources/visible_messages}}) m
JOIN chats c ON c.id = m.chat_id AND c.chat_type = 'group'
WHERE m.message_type = 'text' AND m.id NOT IN (SELECT message_id FROM marketplace_items)
