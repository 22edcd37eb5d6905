SELECT
    i.seller_id,
    coalesce(u.username, 'User ' || i.seller_id) AS username,
    count(*) AS total_items_listed,
    count(*) FILTER (i.status = 'active') AS active_items,
    count(*) FILTER (i.status = 'sold') AS sold_items,
    avg(i.price) AS avg_listing_price,
    sum(i.price)::DECIMAL(18, 2) AS total_listed_value,
    coalesce(sum(i.price) FILTER (i.status = 'sold'), 0)::DECIMAL(18, 2) AS total_sold_value
FROM marketplace_items i
LEFT JOIN users u ON u.id = i.seller_id AND u.is_active
GROUP BY 1, 2
