SELECT
    chat_id,
    count(*) AS replies,
    avg(delay) AS mean_seconds,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
    count(*) FILTER (delay <= 60) AS within_minute
FROM (SELECT *, silence // 1000000 AS delay FROM ({{analytics/message_steps}}))
WHERE previous_sender <> sender_id
GROUP BY chat_id
