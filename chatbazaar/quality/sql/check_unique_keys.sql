WITH held (rule, value, id) AS (
    SELECT 'users.username', username, id FROM users
    UNION ALL SELECT 'users.email', email, id FROM users
    UNION ALL SELECT 'marketplace_categories.name', name, id FROM marketplace_categories
    UNION ALL SELECT 'marketplace_items.message_id', message_id::VARCHAR, id FROM marketplace_items
    UNION ALL SELECT 'seller_profiles.user_id', user_id::VARCHAR, id FROM seller_profiles
)
SELECT rule, value, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM held
GROUP BY ALL
HAVING count(*) > 1
