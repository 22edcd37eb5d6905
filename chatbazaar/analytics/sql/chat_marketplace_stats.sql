SELECT
    i.chat_id,
    CASE WHEN c.id IS NOT NULL THEN coalesce(nullif(c.name, ''), 'Chat Privado') END AS chat_name,
    count(*) AS total_items,
    count(*) FILTER (i.status = 'active') AS active_items,
    count(*) FILTER (i.status = 'sold') AS sold_items
FROM marketplace_items i
LEFT JOIN chats c ON c.id = i.chat_id
GROUP BY ALL
