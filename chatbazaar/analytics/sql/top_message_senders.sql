SELECT
    (row_number() OVER (ORDER BY count(DISTINCT m.id) DESC, u.id))::INTEGER AS position,
    u.id AS user_id,
    u.username,
    count(DISTINCT m.id) AS total_messages
FROM users u
JOIN messages m ON m.sender_id = u.id
GROUP BY u.id, u.username
QUALIFY position <= 10
