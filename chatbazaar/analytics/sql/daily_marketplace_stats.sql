WITH listed AS (
    SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n, avg(price) AS mean
    FROM marketplace_items
    WHERE created_at IS NOT NULL
    GROUP BY 1
),
sold AS (
    SELECT (sold_at AT TIME ZONE 'UTC')::DATE AS date, count(*) AS n
    FROM marketplace_items
    WHERE sold_at IS NOT NULL
    GROUP BY 1
)
SELECT
    date,
    coalesce(listed.n, 0) AS items_listed,
    coalesce(sold.n, 0) AS items_sold,
    coalesce(listed.mean, 0) AS avg_listing_price
FROM listed
FULL JOIN sold USING (date)
