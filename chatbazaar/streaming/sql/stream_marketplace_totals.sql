SELECT
    scope,
    scope_id,
    count(*) AS total_items,
    count(*) FILTER (status = 'active') AS active_items,
    count(*) FILTER (status = 'sold') AS sold_items,
    count(*) FILTER (status = 'cancelled') AS cancelled_items,
    coalesce(sum(price) FILTER (status = 'sold'), 0)::DECIMAL(18, 2) AS sold_value,
    avg(price) AS average_price
FROM (
    SELECT
        unnest(['all', 'seller', 'chat', 'category']) AS scope,
        unnest([0, seller_id, chat_id, category_id]) AS scope_id,
        status,
        price
    FROM marketplace_items
)
WHERE scope_id IS NOT NULL
GROUP BY ALL
