-- Expects records (resource, id, data).
SELECT
    id,
    TRY_CAST((data -> '$.sender_id')::VARCHAR AS BIGINT) AS sender_id,
    TRY_CAST((data -> '$.chat_id')::VARCHAR AS BIGINT) AS chat_id,
    data ->> '$.content' AS content,
    data ->> '$.message_type' AS message_type,
    data ->> '$.sent_at' AS time_text,
    {{sources/utc_time}} AS sent_utc
FROM records
WHERE resource = 'messages'
