SELECT
    id AS chat_id,
    chat_type,
    place // 50 + 1 AS page,
    (place % 50 + 1)::INTEGER AS slot,
    count(*) OVER (PARTITION BY chat_type) AS total,
    (total + 49) // 50 AS total_pages
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY chat_type ORDER BY created_at DESC NULLS FIRST, id) - 1 AS place
    FROM chats
)
