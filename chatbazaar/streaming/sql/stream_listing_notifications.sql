SELECT m.user_id, count(*) AS new_listings, count(DISTINCT i.chat_id) AS chats_with_news
FROM marketplace_items i
JOIN chat_members m ON m.chat_id = i.chat_id
WHERE m.user_id <> i.seller_id AND coalesce(m.joined_at, i.created_at) <= i.created_at
GROUP BY m.user_id
