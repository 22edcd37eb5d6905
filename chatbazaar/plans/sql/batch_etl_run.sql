WITH records AS ({{sources/latest_page_records}}),
people AS (SELECT id FROM records WHERE resource = 'users'),
rooms AS (SELECT id FROM records WHERE resource = 'chats'),
posts AS ({{plans/message_records}}),
offers AS ({{plans/listing_records}}),
declarations AS (
    SELECT TRY_CAST(unnest(json_extract(data, '$.category_ids[*]'))::VARCHAR AS BIGINT) AS category_id
    FROM records
    WHERE resource = 'sellers'
)
{{plans/control_totals}}
