WITH paged AS (
    SELECT resource, id, count(*) AS n FROM ({{sources/page_elements}}) WHERE id IS NOT NULL GROUP BY ALL
),
lined AS (
    SELECT resource, id, count(*) AS n FROM ({{sources/line_objects}}) WHERE id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT resource, paged.n AS in_pages, lined.n AS in_lines FROM paged FULL JOIN lined USING (resource, id)
)
SELECT
    resource,
    count(in_pages + in_lines) AS in_both,
    count(in_pages) FILTER (in_lines IS NULL) AS only_pages,
    count(in_lines) FILTER (in_pages IS NULL) AS only_lines,
    coalesce(sum(in_pages - 1), 0)::BIGINT AS page_repeats,
    coalesce(sum(in_lines - 1), 0)::BIGINT AS line_repeats
FROM unnest(['users', 'chats', 'messages', 'marketplace_items', 'categories', 'sellers']) r (resource)
LEFT JOIN compared USING (resource)
GROUP BY resource
