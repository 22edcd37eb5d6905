WITH placed AS (
    SELECT
        id,
        row_number() OVER (ORDER BY sent_at DESC NULLS FIRST, id) AS place,
        (place + 249) // 250 AS page,
        count(*) OVER () AS total
    FROM ({{sources/visible_messages}})
)
SELECT
    page,
    count(*) AS n_items,
    arg_min(id, place) AS first_id,
    arg_max(id, place) AS last_id,
    max(place) < total AS has_next,
    CASE WHEN max(place) < total THEN page + 1 END AS next_page,
    nullif(page - 1, 0) AS prev_page,
    total,
    (total + 249) // 250 AS total_pages
FROM placed
GROUP BY page, total
