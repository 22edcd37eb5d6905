SELECT resource, id, data, count(*) OVER (PARTITION BY resource, id) AS copies
FROM ({{sources/page_elements}})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource, id ORDER BY fetch_id DESC, place DESC) = 1
