SELECT
    id,
    row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
    (position + 49) // 50 AS page,
    seller_id,
    chat_id,
    category_id,
    title,
    price,
    created_at
FROM marketplace_items
WHERE status = 'active'
    AND price BETWEEN 20.00 AND 600.00
    AND (title ILIKE '%retro%' OR description ILIKE '%retro%')
