SELECT
    p.id AS profile_id,
    p.user_id,
    p.display_name,
    p.location,
    coalesce(list({'id': c.id, 'name': c.name} ORDER BY c.id) FILTER (c.id IS NOT NULL), []) AS categories
FROM seller_profiles p
LEFT JOIN seller_categories l ON l.seller_profile_id = p.id
LEFT JOIN marketplace_categories c ON c.id = l.category_id
GROUP BY 1, 2, 3, 4
