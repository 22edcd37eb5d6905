SELECT
    chat_id,
    session_no,
    min(sent_at) AS started_at,
    max(sent_at) AS ended_at,
    count(*) AS n_messages,
    count(DISTINCT sender_id) AS n_senders,
    first(sender_id ORDER BY sent_at, id) AS opened_by
FROM (
    SELECT
        *,
        count(*) FILTER (silence IS NULL OR silence > 1800000000)
            OVER (PARTITION BY chat_id ORDER BY sent_at, id) AS session_no
    FROM ({{analytics/message_steps}})
)
GROUP BY ALL
