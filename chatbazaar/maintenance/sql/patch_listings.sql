-- The stored row counts as a first update that sends every field.
WITH versions AS (
    SELECT
        id, 0 AS step,
        ['title', 'description', 'price', 'current_price', 'is_negotiable', 'status', 'image_urls'] AS sent,
        title, description, price, current_price, is_negotiable, status, image_urls, sold_at
    FROM marketplace_items
    UNION ALL
    SELECT
        item_id, step, sent_fields,
        body.title, body.description, body.price, body.current_price, body.is_negotiable, body.status,
        CASE WHEN len(body.image_urls) > 0 THEN to_json(body.image_urls)::VARCHAR END, NULL
    FROM ({{maintenance/accepted_listing_updates}})
)
SELECT
    id,
    last(title ORDER BY step) FILTER (list_contains(sent, 'title')) AS title,
    last(description ORDER BY step) FILTER (list_contains(sent, 'description')) AS description,
    last(price ORDER BY step) FILTER (list_contains(sent, 'price')) AS price,
    last(current_price ORDER BY step) FILTER (list_contains(sent, 'current_price')) AS current_price,
    last(is_negotiable ORDER BY step) FILTER (list_contains(sent, 'is_negotiable')) AS is_negotiable,
    last(status ORDER BY step) FILTER (list_contains(sent, 'status')) AS status,
    last(image_urls ORDER BY step) FILTER (list_contains(sent, 'image_urls')) AS image_urls,
    max(sold_at) AS sold_at,
    count(*) - 1 AS updates_applied
FROM versions
GROUP BY id
