SELECT
    request_id,
    body.name AS name,
    outcome,
    CASE
        WHEN outcome = 'added' THEN step + greatest(0, (SELECT max(id) FROM marketplace_categories))
    END AS category_id
FROM (
    SELECT
        *,
        CASE
            WHEN coalesce(length(body.name), 0) NOT BETWEEN 1 AND 100 THEN 'invalid'
            WHEN body.name IN (SELECT name FROM marketplace_categories) THEN 'exists'
            WHEN step = min(step) OVER (PARTITION BY body.name) THEN 'added'
            ELSE 'repeat'
        END AS outcome
    FROM ({{maintenance/ordered_requests}})
    WHERE kind = 'create_category'
)
