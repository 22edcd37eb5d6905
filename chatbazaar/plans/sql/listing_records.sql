-- Expects records (resource, id, data).
SELECT
    *,
    TRY_CAST((data -> '$.seller_id')::VARCHAR AS BIGINT) AS seller_id,
    TRY_CAST((data -> '$.chat_id')::VARCHAR AS BIGINT) AS chat_id,
    TRY_CAST((data -> '$.category_id')::VARCHAR AS BIGINT) AS category_id,
    data ->> '$.title' AS title,
    TRY_CAST(data ->> '$.price' AS DECIMAL(10, 2)) AS price,
    data ->> '$.status' AS status,
    (SELECT {{sources/utc_time}} FROM (SELECT data ->> '$.created_at' AS time_text)) AS created_utc,
    (SELECT {{sources/utc_time}} FROM (SELECT data ->> '$.sold_at' AS time_text)) AS sold_utc
FROM records
WHERE resource = 'marketplace_items'
