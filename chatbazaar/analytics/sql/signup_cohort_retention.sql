WITH cohorts AS (
    SELECT
        id,
        date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
    WHERE created_at IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, m.sent_utc::DATE)::INTEGER AS month_offset,
    cohort_size,
    count(DISTINCT m.sender_id) AS senders,
    count(DISTINCT m.sender_id) / cohort_size AS retention
FROM cohorts c
JOIN ({{sources/visible_messages}}) m ON m.sender_id = c.id
WHERE m.sent_utc >= cohort_month
GROUP BY 1, 2, 3
