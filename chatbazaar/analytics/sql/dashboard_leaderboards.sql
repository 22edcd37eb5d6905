WITH by_total (board, size, id, total) AS (
    SELECT 'users', 10, user_id, total_messages_sent FROM ({{analytics/user_statistics}})
    UNION ALL
    SELECT 'chats', 10, chat_id, total_messages FROM ({{analytics/chat_statistics}})
    UNION ALL
    SELECT 'categories', 20, category_id, sold_items FROM ({{analytics/category_statistics}})
    UNION ALL
    SELECT 'sellers', 20, seller_id, sold_items FROM ({{analytics/seller_statistics}})
    UNION ALL
    SELECT 'listing_chats', 20, chat_id, total_items FROM ({{analytics/chat_marketplace_stats}})
),
by_date (board, date, total) AS (
    SELECT 'message_days', date, total_messages FROM ({{analytics/daily_message_stats}})
    UNION ALL
    SELECT 'listing_days', date, items_listed FROM ({{analytics/daily_marketplace_stats}})
)
SELECT
    board,
    (row_number() OVER (PARTITION BY board ORDER BY total DESC, id))::INTEGER AS position,
    id::VARCHAR AS entry,
    total
FROM by_total
QUALIFY position <= size
UNION ALL
SELECT
    board,
    (row_number() OVER (PARTITION BY board ORDER BY date DESC))::INTEGER AS position,
    date::VARCHAR,
    total
FROM by_date
QUALIFY position <= 30
