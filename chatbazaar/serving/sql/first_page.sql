-- Expects listed, with a position from 1.
SELECT
    *,
    count(*) OVER () AS total,
    (total + 49) // 50 AS total_pages,
    total > 50 AS has_next,
    CASE WHEN total > 50 THEN 2::BIGINT END AS next_page,
    NULL::BIGINT AS prev_page
FROM listed
QUALIFY position <= 50
