SELECT
    request_id,
    outcome,
    CASE WHEN outcome = 'added' THEN coalesce(body.message_type, 'text') END AS message_type,
    CASE WHEN outcome = 'added' THEN received_at END AS sent_at,
    CASE WHEN outcome = 'added' THEN step + greatest(0, (SELECT max(id) FROM messages)) END AS message_id
FROM (
    SELECT
        *,
        CASE
            WHEN chat_id IS NULL OR user_id IS NULL OR coalesce(body.content, '') = '' THEN 'invalid'
            WHEN chat_id NOT IN (SELECT id FROM chats) THEN 'unknown_chat'
            WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
            ELSE 'added'
        END AS outcome
    FROM ({{maintenance/ordered_requests}})
    WHERE kind = 'create_message'
)
