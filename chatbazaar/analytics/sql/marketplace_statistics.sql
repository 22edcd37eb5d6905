SELECT
    count(*) AS total_items,
    count(*) FILTER (status = 'active') AS active_items,
    count(*) FILTER (status = 'sold') AS sold_items,
    count(*) FILTER (status = 'cancelled') AS cancelled_items,
    coalesce(sum(price) FILTER (status = 'sold'), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(avg(price), 0) AS average_price
FROM marketplace_items
