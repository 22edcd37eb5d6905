SELECT
    date_trunc('month', m.sent_utc)::DATE AS month,
    count(DISTINCT m.id) AS candidates,
    count(DISTINCT i.message_id) AS listed,
    count(DISTINCT i.message_id) FILTER (i.status = 'sold') AS sold,
    listed / candidates AS list_rate,
    coalesce(sold / nullif(listed, 0), 0) AS sale_rate
FROM ({{sources/visible_messages}}) m
JOIN chats c ON c.id = m.chat_id AND c.chat_type = 'group'
LEFT JOIN marketplace_items i ON i.message_id = m.id
WHERE m.message_type = 'text' AND m.sent_at IS NOT NULL
GROUP BY 1
