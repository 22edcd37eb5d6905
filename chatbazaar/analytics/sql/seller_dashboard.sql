WITH items AS (
    SELECT
        *,
        price > 0 AND current_price > 0 AS negotiated,
        count(*) OVER (PARTITION BY seller_id, category_id) AS in_category,
        EXISTS (SELECT 1 FROM seller_profiles p WHERE p.user_id = i.seller_id) AS has_profile,
        EXISTS (
            SELECT 1
            FROM seller_profiles p
            JOIN seller_categories l ON l.seller_profile_id = p.id
            WHERE p.user_id = i.seller_id AND l.category_id = i.category_id
        ) AS declared
    FROM marketplace_items i
)
SELECT
    seller_id,
    has_profile,
    count(*) AS listed,
    count(*) FILTER (status = 'sold') AS sold,
    count(*) FILTER (status = 'sold') / count(*) AS sell_through,
    (sum(price - current_price) FILTER (negotiated))::DOUBLE
        / (sum(price) FILTER (negotiated))::DOUBLE AS discount,
    first(category_id ORDER BY in_category DESC, category_id)
        FILTER (category_id IS NOT NULL) AS main_category_id,
    count(category_id) FILTER (NOT declared) AS undeclared_listings
FROM items
GROUP BY seller_id, has_profile
