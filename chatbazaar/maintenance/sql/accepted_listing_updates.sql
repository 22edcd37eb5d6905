SELECT *
FROM ({{maintenance/ordered_requests}})
WHERE kind = 'update_listing'
    AND item_id IN (SELECT id FROM marketplace_items)
    AND NOT (list_contains(sent_fields, 'title') AND coalesce(length(body.title), 0) NOT BETWEEN 1 AND 200)
    AND NOT (list_contains(sent_fields, 'price') AND coalesce(body.price, 0) <= 0)
    AND NOT (list_contains(sent_fields, 'current_price') AND coalesce(body.current_price, 1) <= 0)
    AND NOT (
        list_contains(sent_fields, 'status')
        AND coalesce(body.status, 'active') NOT IN ('active', 'sold', 'cancelled', 'pending')
    )
