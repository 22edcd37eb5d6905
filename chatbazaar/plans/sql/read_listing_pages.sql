WITH records AS ({{sources/latest_page_records}})
SELECT
    id,
    seller_id,
    chat_id,
    category_id,
    title,
    price,
    status,
    CASE
        WHEN json_type(data, '$.image_urls') = 'ARRAY' THEN json_extract_string(data, '$.image_urls[*]')
    END AS image_urls,
    created_utc AT TIME ZONE 'UTC' AS created_at,
    copies
FROM ({{plans/listing_records}})
