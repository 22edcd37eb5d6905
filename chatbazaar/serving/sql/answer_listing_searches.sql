WITH searches AS (
    SELECT
        *,
        -- A final unpaired backslash stands for itself.
        '%' || lower(body.term)
            || CASE WHEN length(regexp_extract(body.term, '\\*\z')) % 2 = 1 THEN '\%' ELSE '%' END
            AS pattern
    FROM api_requests
    WHERE kind = 'search_listings'
)
SELECT
    s.request_id,
    count(i.id) AS total,
    coalesce(
        list(i.id ORDER BY i.created_at DESC NULLS FIRST, i.id) FILTER (i.id IS NOT NULL), []
    )[1:50] AS first_page
FROM searches s
LEFT JOIN marketplace_items i
    ON (s.chat_id IS NULL OR i.chat_id = s.chat_id)
    AND (s.user_id IS NULL OR i.seller_id = s.user_id)
    AND (s.category_id IS NULL OR i.category_id = s.category_id)
    AND (coalesce(s.body.status, '') = '' OR i.status = s.body.status)
    AND (s.body.min_price IS NULL OR i.price >= s.body.min_price)
    AND (s.body.max_price IS NULL OR i.price <= s.body.max_price)
    AND (
        s.pattern IS NULL
        OR lower(i.title) LIKE s.pattern ESCAPE '\'
        OR lower(i.description) LIKE s.pattern ESCAPE '\'
    )
GROUP BY s.request_id
