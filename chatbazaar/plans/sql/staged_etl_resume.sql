WITH records AS ({{sources/latest_page_records}}),
posts AS ({{plans/message_records}}),
rooms AS (SELECT id, data ->> '$.chat_type' AS chat_type FROM records WHERE resource = 'chats')
SELECT
    sent_utc::DATE AS date,
    count(*) AS total_messages,
    count(DISTINCT sender_id) AS unique_users,
    count(DISTINCT chat_id) AS unique_chats,
    count(chat_id) FILTER (coalesce(chat_type, 'private') = 'private') AS private_messages,
    count(chat_id) FILTER (chat_type <> 'private') AS group_messages
FROM posts
LEFT JOIN rooms ON rooms.id = posts.chat_id
WHERE sent_utc IS NOT NULL
GROUP BY ALL
