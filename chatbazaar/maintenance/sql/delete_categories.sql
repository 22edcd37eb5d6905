WITH asked AS (
    SELECT
        *,
        (SELECT count(*) FROM marketplace_categories WHERE id = r.category_id) AS known,
        (SELECT count(*) FROM marketplace_items WHERE category_id = r.category_id) AS items,
        (SELECT count(*) FROM seller_categories WHERE category_id = r.category_id) AS links,
        step = min(step) OVER (PARTITION BY category_id) AS is_first
    FROM ({{maintenance/ordered_requests}}) r
    WHERE kind = 'delete_category'
)
SELECT
    request_id,
    category_id,
    CASE
        WHEN known = 0 THEN 'not_found'
        WHEN items > 0 THEN 'in_use'
        WHEN is_first THEN 'deleted'
        ELSE 'not_found'
    END AS outcome,
    CASE WHEN outcome = 'in_use' THEN items ELSE 0 END AS blocking_items,
    CASE WHEN outcome = 'deleted' THEN links ELSE 0 END AS links_removed
FROM asked
