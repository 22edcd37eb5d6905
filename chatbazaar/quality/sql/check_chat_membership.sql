WITH counted AS (
    SELECT
        c.id AS chat_id,
        c.chat_type,
        (SELECT count(*) FROM chat_members WHERE chat_id = c.id) AS member_count,
        count(m.id) FILTER (j.user_id IS NULL) AS outsider_messages,
        count(m.id) FILTER (m.sent_at < j.joined_at) AS early_messages
    FROM chats c
    LEFT JOIN ({{sources/visible_messages}}) m ON m.chat_id = c.id
    LEFT JOIN chat_members j ON j.chat_id = m.chat_id AND j.user_id = m.sender_id
    GROUP BY c.id, c.chat_type
)
SELECT
    chat_id,
    member_count,
    member_count < 2 OR (chat_type = 'private' AND member_count > 2) AS bad_size,
    outsider_messages,
    early_messages
FROM counted
WHERE bad_size OR outsider_messages > 0 OR early_messages > 0
