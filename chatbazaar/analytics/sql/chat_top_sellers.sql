WITH sellers AS (
    SELECT i.chat_id, u.id AS user_id, u.username, count(*) AS items_sold
    FROM marketplace_items i
    JOIN users u ON u.id = i.seller_id
    WHERE i.status = 'sold'
    GROUP BY ALL
),
rankings AS (
    SELECT
        chat_id,
        list(struct_pack(user_id, username, items_sold) ORDER BY items_sold DESC, user_id) AS ranking
    FROM sellers
    GROUP BY chat_id
)
SELECT chat_id, total_items, active_items, sold_items, coalesce(ranking[1:10], []) AS top_sellers
FROM ({{analytics/chat_marketplace_stats}})
LEFT JOIN rankings USING (chat_id)
