SELECT item_id, status, price, current_price, updates_applied, last_update_at
FROM (
    SELECT item_id, max(received_at) AS last_update_at
    FROM ({{maintenance/accepted_listing_updates}})
    GROUP BY item_id
)
JOIN ({{maintenance/patch_listings}}) ON id = item_id
