WITH sellers AS ({{analytics/seller_statistics}}),
rankings AS (
    SELECT 'sold' AS ranked_by, sold_items AS items_sold, * FROM sellers
    UNION ALL
    SELECT 'listed', total_items_listed, * FROM sellers
)
SELECT
    ranked_by,
    (row_number() OVER (PARTITION BY ranked_by ORDER BY items_sold DESC, seller_id))::INTEGER AS position,
    seller_id,
    username,
    items_sold,
    total_sold_value AS total_revenue
FROM rankings
QUALIFY position <= 10
