WITH lists AS (
    SELECT
        list_no,
        seller_id,
        count(*) FILTER (status = 'sold') AS items_sold,
        coalesce(sum(price) FILTER (status = 'sold'), 0)::DECIMAL(18, 2) AS total_revenue
    FROM (
        SELECT 1 AS list_no, * FROM marketplace_items
        WHERE created_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
        UNION ALL
        SELECT 2, * FROM marketplace_items
    )
    GROUP BY list_no, seller_id
    QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY items_sold DESC, seller_id) <= 10
)
SELECT
    seller_id,
    coalesce(u.username, 'User ' || seller_id) AS username,
    items_sold,
    total_revenue,
    list_no = 1 AS stale
FROM lists
LEFT JOIN users u ON u.id = seller_id AND u.is_active
QUALIFY list_no = max(list_no) OVER (PARTITION BY seller_id)
