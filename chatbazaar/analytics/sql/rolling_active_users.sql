WITH activity AS (
    SELECT DISTINCT sender_id, sent_utc::DATE AS day FROM ({{sources/visible_messages}})
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM activity
)
SELECT
    date,
    count(DISTINCT sender_id) FILTER (day = date) AS active_1d,
    count(DISTINCT sender_id) FILTER (day > date - 7) AS active_7d,
    count(DISTINCT sender_id) AS active_30d,
    coalesce(active_1d / nullif(active_30d, 0), 0) AS stickiness
FROM calendar
LEFT JOIN activity ON day BETWEEN date - 29 AND date
GROUP BY date
