WITH records AS ({{sources/latest_line_records}}),
rooms AS (
    SELECT
        id,
        data ->> '$.name' AS name,
        data ->> '$.chat_type' AS chat_type,
        data ->> '$.created_at' AS time_text,
        {{sources/utc_time}} AS created_utc
    FROM records
    WHERE resource = 'chats'
)
SELECT
    c.id AS chat_id,
    coalesce(nullif(c.name, ''), 'Chat Privado') AS chat_name,
    c.chat_type,
    count(m.id) AS total_messages,
    count(DISTINCT m.sender_id) AS unique_senders,
    min(m.sent_utc) AT TIME ZONE 'UTC' AS first_message_date,
    max(m.sent_utc) AT TIME ZONE 'UTC' AS last_message_date,
    c.created_utc AT TIME ZONE 'UTC' AS created_at
FROM rooms c
LEFT JOIN ({{plans/message_records}}) m ON m.chat_id = c.id
GROUP BY ALL
