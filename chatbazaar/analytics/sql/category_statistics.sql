SELECT
    i.category_id,
    c.name AS category_name,
    count(*) AS total_items,
    count(*) FILTER (i.status = 'active') AS active_items,
    count(*) FILTER (i.status = 'sold') AS sold_items,
    count(*) FILTER (i.status = 'cancelled') AS cancelled_items,
    avg(i.price) AS avg_price
FROM marketplace_items i
LEFT JOIN marketplace_categories c ON c.id = i.category_id
WHERE i.category_id IS NOT NULL
GROUP BY ALL
