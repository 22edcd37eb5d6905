WITH records AS ({{sources/latest_line_records}}),
people AS (
    SELECT
        id,
        data ->> '$.username' AS username,
        TRY_CAST((data -> '$.is_active')::VARCHAR AS BOOLEAN) AS is_active,
        data ->> '$.created_at' AS time_text,
        {{sources/utc_time}} AS created_utc
    FROM records
    WHERE resource = 'users'
)
SELECT
    u.id AS user_id,
    u.username,
    count(m.id) AS total_messages_sent,
    count(DISTINCT m.chat_id) AS chats_participated,
    max(m.sent_utc) AT TIME ZONE 'UTC' AS last_message_date,
    u.is_active,
    u.created_utc AT TIME ZONE 'UTC' AS created_at
FROM people u
LEFT JOIN ({{plans/message_records}}) m ON m.sender_id = u.id
GROUP BY ALL
