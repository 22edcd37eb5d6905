WITH records AS ({{sources/latest_line_records}})
SELECT
    i.seller_id,
    coalesce(u.data ->> '$.username', 'User ' || i.seller_id) AS username,
    count(*) AS total_items_listed,
    count(*) FILTER (i.status = 'active') AS active_items,
    count(*) FILTER (i.status = 'sold') AS sold_items,
    coalesce(avg(i.price), 0) AS avg_listing_price,
    coalesce(sum(i.price), 0)::DECIMAL(18, 2) AS total_listed_value,
    coalesce(sum(i.price) FILTER (i.status = 'sold'), 0)::DECIMAL(18, 2) AS total_sold_value
FROM ({{plans/listing_records}}) i
LEFT JOIN records u ON u.resource = 'users' AND u.id = i.seller_id
WHERE i.seller_id IS NOT NULL
GROUP BY 1, 2
