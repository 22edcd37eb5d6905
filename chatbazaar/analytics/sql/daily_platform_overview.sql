WITH happenings AS (
    SELECT what, (instant AT TIME ZONE 'UTC')::DATE AS date
    FROM (
        SELECT 'user' AS what, created_at AS instant FROM users
        UNION ALL SELECT 'chat', created_at FROM chats
        UNION ALL SELECT 'message', sent_at FROM ({{sources/visible_messages}})
        UNION ALL SELECT 'listing', created_at FROM marketplace_items
        UNION ALL SELECT 'sale', sold_at FROM marketplace_items
    )
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM happenings
),
days AS (
    SELECT
        date,
        count(*) FILTER (what = 'user') AS new_users,
        count(*) FILTER (what = 'chat') AS new_chats,
        count(*) FILTER (what = 'message') AS total_messages,
        count(*) FILTER (what = 'listing') AS items_listed,
        count(*) FILTER (what = 'sale') AS items_sold
    FROM calendar
    LEFT JOIN happenings USING (date)
    GROUP BY date
)
SELECT
    *,
    (sum(new_users) OVER (ORDER BY date))::BIGINT AS users_to_date,
    (sum(total_messages) OVER (ORDER BY date ROWS 6 PRECEDING))::BIGINT AS messages_7d
FROM days
