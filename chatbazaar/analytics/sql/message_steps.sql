-- Every dated message with its predecessor's sender and the microseconds since that predecessor.
SELECT
    id,
    chat_id,
    sender_id,
    sent_at,
    lag(sender_id) OVER in_chat AS previous_sender,
    epoch_us(sent_at) - epoch_us(lag(sent_at) OVER in_chat) AS silence
FROM ({{sources/visible_messages}})
WHERE sent_at IS NOT NULL
WINDOW in_chat AS (PARTITION BY chat_id ORDER BY sent_at, id)
