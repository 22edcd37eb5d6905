-- Expects people (id), rooms (id), posts, offers and declarations (category_id).
SELECT
    'user_statistics' AS table_name,
    count(*) AS row_count,
    (SELECT count(*) FROM posts WHERE sender_id IN (SELECT id FROM people)) AS counted
FROM people
UNION ALL
SELECT 'chat_statistics', count(*), (SELECT count(*) FROM posts WHERE chat_id IN (SELECT id FROM rooms))
FROM rooms
UNION ALL SELECT 'daily_message_stats', count(DISTINCT sent_utc::DATE), count(sent_utc) FROM posts
UNION ALL SELECT 'hourly_message_stats', count(DISTINCT hour(sent_utc)), count(sent_utc) FROM posts
UNION ALL SELECT 'weekday_message_stats', 7, count(sent_utc) FROM posts
UNION ALL
SELECT 'message_type_summary', count(DISTINCT coalesce(message_type, 'text')), count(*) FROM posts
UNION ALL SELECT 'marketplace_statistics', 1, count(*) FROM offers
UNION ALL SELECT 'category_statistics', count(DISTINCT category_id), count(category_id) FROM offers
UNION ALL SELECT 'seller_statistics', count(DISTINCT seller_id), count(seller_id) FROM offers
UNION ALL SELECT 'chat_marketplace_stats', count(DISTINCT chat_id), count(chat_id) FROM offers
UNION ALL
SELECT 'top_sellers', count(*), coalesce(sum(sold), 0)::BIGINT
FROM (
    SELECT count(*) FILTER (status = 'sold') AS sold
    FROM offers
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
    ORDER BY sold DESC
    LIMIT 10
)
UNION ALL
SELECT 'daily_marketplace_stats', count(DISTINCT day), (SELECT count(created_utc) FROM offers)
FROM (SELECT unnest([created_utc::DATE, sold_utc::DATE]) AS day FROM offers)
UNION ALL
SELECT 'seller_category_stats', count(DISTINCT category_id), count(category_id) FROM declarations
