-- Every response; items is null unless the response is good.
SELECT
    *,
    CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS items
FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM api_pages)
