WITH responses AS (
    SELECT
        *,
        items IS NOT NULL AS good,
        fetch_id = max(fetch_id) FILTER (good) OVER (PARTITION BY crawl_id, resource, page) AS used,
        max(TRY_CAST(doc ->> '$.total_pages' AS BIGINT))
            FILTER (good AND json_type(doc, '$.total_pages') LIKE '%BIGINT')
            OVER (PARTITION BY crawl_id, resource) AS announced_pages,
        max(TRY_CAST(doc ->> '$.total' AS BIGINT))
            FILTER (good AND json_type(doc, '$.total') LIKE '%BIGINT')
            OVER (PARTITION BY crawl_id, resource) AS announced_total
    FROM ({{sources/responses}})
)
SELECT
    r.crawl_id,
    r.resource,
    count(DISTINCT r.fetch_id) AS responses,
    count(DISTINCT r.fetch_id) FILTER (NOT good) AS bad_responses,
    count(DISTINCT page) FILTER (good) AS good_pages,
    announced_pages,
    announced_total,
    CASE WHEN announced_pages < 0 THEN 0 ELSE announced_pages END
        - count(DISTINCT page) FILTER (good AND page BETWEEN 1 AND announced_pages) AS missing_pages,
    count(e.place) AS records,
    count(DISTINCT e.id) AS distinct_ids
FROM responses r
LEFT JOIN ({{sources/page_elements}}) e ON e.fetch_id = r.fetch_id AND r.used
GROUP BY r.crawl_id, r.resource, announced_pages, announced_total
