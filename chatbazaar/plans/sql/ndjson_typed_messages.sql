WITH records AS ({{sources/latest_line_records}})
SELECT
    id,
    sender_id,
    chat_id,
    content,
    coalesce(message_type, 'text') AS message_type,
    sent_utc AT TIME ZONE 'UTC' AS sent_at,
    sent_utc::DATE AS sent_date
FROM ({{plans/message_records}})
