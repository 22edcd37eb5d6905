WITH waits AS (
    SELECT category_id, (epoch_us(sold_at) - epoch_us(created_at)) // 1000000 AS wait
    FROM marketplace_items
    WHERE status = 'sold' AND category_id IS NOT NULL AND sold_at >= created_at
)
SELECT
    category_id,
    c.name AS category_name,
    count(*) AS sold_items,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds,
    avg(wait) AS mean_seconds
FROM waits
LEFT JOIN marketplace_categories c ON c.id = category_id
GROUP BY 1, 2
