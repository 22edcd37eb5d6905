WITH decided AS (
    SELECT
        *,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM users WHERE id = r.user_id) THEN 'unknown_user'
            WHEN user_id IN (SELECT user_id FROM seller_profiles) THEN 'has_profile'
            WHEN step = min(step) OVER (PARTITION BY user_id) THEN 'added'
            ELSE 'repeat'
        END AS outcome,
        (SELECT list(id ORDER BY id) FROM marketplace_categories WHERE list_contains(category_ids, id))
            AS known
    FROM ({{maintenance/ordered_requests}}) r
    WHERE kind = 'create_profile'
)
SELECT
    request_id,
    user_id,
    outcome,
    CASE WHEN outcome = 'added' THEN coalesce(known, []) END AS linked_categories,
    CASE
        WHEN outcome = 'added'
        THEN step + greatest(
            0, (SELECT max(id) FROM seller_profiles), (SELECT max(seller_profile_id) FROM seller_categories)
        )
    END AS profile_id
FROM decided
