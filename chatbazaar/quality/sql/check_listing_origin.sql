WITH traced AS (
    SELECT i.id, i.seller_id, i.chat_id, m.id AS message, m.sender_id, m.chat_id AS sent_in, c.chat_type
    FROM marketplace_items i
    LEFT JOIN messages m ON m.id = i.message_id
    LEFT JOIN chats c ON c.id = i.chat_id
)
SELECT id AS item_id, 'no_message' AS problem FROM traced WHERE message IS NULL
UNION SELECT id, 'other_seller' FROM traced WHERE seller_id <> sender_id
UNION SELECT id, 'other_chat' FROM traced WHERE chat_id <> sent_in
UNION SELECT id, 'no_chat' FROM traced WHERE chat_id NOT IN (SELECT id FROM chats)
UNION SELECT id, 'not_group' FROM traced WHERE chat_type <> 'group'
