WITH placed AS (
    SELECT
        c.id AS chat_id,
        m.id,
        row_number() OVER (PARTITION BY c.id ORDER BY m.sent_at DESC NULLS FIRST, m.id) AS place,
        count(m.id) OVER (PARTITION BY c.id) AS total
    FROM chats c
    LEFT JOIN ({{sources/visible_messages}}) m ON m.chat_id = c.id
)
SELECT
    chat_id,
    (place + 49) // 50 AS page,
    coalesce(list(id ORDER BY place) FILTER (id IS NOT NULL), []) AS message_ids,
    max(place) < total AS has_next,
    total,
    (total + 49) // 50 AS total_pages
FROM placed
GROUP BY chat_id, page, total
