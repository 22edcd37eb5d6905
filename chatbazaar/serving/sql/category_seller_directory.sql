SELECT
    c.id AS category_id,
    (row_number() OVER (ORDER BY c.name, c.id))::INTEGER AS position,
    c.name,
    count(p.id) AS total_sellers,
    (count(p.id) + 49) // 50 AS total_pages,
    coalesce(
        list(p.id ORDER BY p.created_at DESC NULLS FIRST, p.id) FILTER (p.id IS NOT NULL), []
    )[1:50] AS first_page
FROM marketplace_categories c
LEFT JOIN seller_categories l ON l.category_id = c.id
LEFT JOIN seller_profiles p ON p.id = l.seller_profile_id
GROUP BY c.id, c.name
