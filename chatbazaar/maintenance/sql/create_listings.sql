WITH screened AS (
    SELECT
        r.*,
        m.sender_id,
        CASE
            WHEN r.message_id IS NULL
                OR r.chat_id IS NULL
                OR coalesce(length(r.body.title), 0) NOT BETWEEN 1 AND 200
                OR coalesce(r.body.price, 0) <= 0
                OR length(r.body.currency) > 3
            THEN 'invalid'
            WHEN m.id IS NULL THEN 'unknown_message'
            WHEN m.chat_id <> r.chat_id THEN 'wrong_chat'
            WHEN c.id IS NULL THEN 'unknown_chat'
            WHEN c.chat_type <> 'group' THEN 'not_group'
            WHEN r.message_id IN (SELECT message_id FROM marketplace_items) THEN 'already_listed'
            WHEN r.category_id IS NOT NULL AND r.category_id NOT IN (SELECT id FROM marketplace_categories)
            THEN 'unknown_category'
        END AS refusal
    FROM ({{maintenance/ordered_requests}}) r
    LEFT JOIN (SELECT DISTINCT id, chat_id, sender_id FROM messages) m ON m.id = r.message_id
    LEFT JOIN chats c ON c.id = r.chat_id
    WHERE r.kind = 'create_listing'
),
decided AS (
    SELECT *, refusal IS NULL AND step = min(step) OVER (PARTITION BY message_id, refusal) AS added
    FROM screened
)
SELECT
    request_id,
    CASE WHEN added THEN 'added' ELSE coalesce(refusal, 'repeat') END AS outcome,
    CASE WHEN added THEN sender_id END AS seller_id,
    CASE WHEN added THEN coalesce(body.currency, 'USD') END AS currency,
    CASE WHEN added THEN coalesce(body.is_negotiable, true) END AS is_negotiable,
    CASE WHEN added THEN coalesce(len(body.image_urls), 0)::INTEGER END AS image_count
FROM decided
