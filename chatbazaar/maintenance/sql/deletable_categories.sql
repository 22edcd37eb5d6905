SELECT *
FROM marketplace_categories c
WHERE NOT EXISTS (SELECT 1 FROM marketplace_items WHERE category_id = c.id)
