WITH chosen AS (
    SELECT resource, crawl_id, page, max(fetch_id) FILTER (items IS NOT NULL) AS fetch_id
    FROM ({{sources/responses}})
    GROUP BY resource, crawl_id, page
)
SELECT
    c.resource,
    count(DISTINCT c.fetch_id) AS pages_used,
    count(*) FILTER (c.fetch_id IS NULL) AS pages_skipped,
    count(e.place) AS lines,
    count(DISTINCT e.id) AS distinct_ids
FROM chosen c
LEFT JOIN ({{sources/page_elements}}) e ON e.fetch_id = c.fetch_id
GROUP BY c.resource
