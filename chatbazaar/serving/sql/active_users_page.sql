SELECT
    row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
    id,
    username,
    email,
    full_name,
    created_at,
    count(*) OVER () AS total,
    (total + 49) // 50 AS total_pages,
    total > 100 AS has_next,
    CASE WHEN total > 100 THEN 3::BIGINT END AS next_page,
    1::BIGINT AS prev_page
FROM users
WHERE is_active
QUALIFY position BETWEEN 51 AND 100
