WITH sellers AS (
    SELECT u.id AS user_id, u.username, count(*) AS items_sold
    FROM marketplace_items i
    JOIN users u ON u.id = i.seller_id
    WHERE i.status = 'sold'
    GROUP BY ALL
)
SELECT
    count(*) AS total_items,
    count(*) FILTER (status = 'active') AS active_items,
    count(*) FILTER (status = 'sold') AS sold_items,
    (SELECT coalesce(list(s ORDER BY items_sold DESC, user_id)[1:10], []) FROM sellers s) AS top_sellers
FROM marketplace_items
