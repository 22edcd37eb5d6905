SELECT l.category_id, c.name AS category_name, count(*) AS sellers_count
FROM seller_categories l
JOIN seller_profiles p ON p.id = l.seller_profile_id
LEFT JOIN marketplace_categories c ON c.id = l.category_id
GROUP BY ALL
