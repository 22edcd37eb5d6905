WITH placed AS (
    SELECT
        c.id AS chat_id,
        m.user_id,
        row_number() OVER (PARTITION BY c.id ORDER BY m.user_id) AS place,
        count(m.user_id) OVER (PARTITION BY c.id) AS total
    FROM chats c
    LEFT JOIN chat_members m ON m.chat_id = c.id
)
SELECT
    chat_id,
    (place + 49) // 50 AS page,
    coalesce(list(user_id ORDER BY place) FILTER (user_id IS NOT NULL), []) AS member_ids,
    max(place) < total AS has_next,
    total,
    (total + 49) // 50 AS total_pages
FROM placed
GROUP BY chat_id, page, total
