WITH results AS (
    SELECT
        1 AS load_no,
        u.id AS user_id,
        u.username,
        count(m.id) AS total_messages_sent,
        count(DISTINCT m.chat_id) AS chats_participated,
        max(m.sent_at) AS last_message_date
    FROM users u
    LEFT JOIN ({{sources/visible_messages}}) m ON m.sender_id = u.id AND m.sent_utc < '2024-10-01'
    WHERE u.created_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
    GROUP BY u.id, u.username
    UNION ALL
    SELECT 2, * EXCLUDE (is_active, created_at) FROM ({{analytics/user_statistics}})
)
SELECT
    * EXCLUDE (load_no),
    min(load_no) OVER (PARTITION BY user_id) AS inserted_in,
    load_no AS written_in
FROM results
QUALIFY load_no = max(load_no) OVER (PARTITION BY user_id)
