-- The stored row counts as a first update that sends every field and its links.
WITH versions AS (
    SELECT
        id, 0 AS step, ['display_name', 'bio', 'location', 'contact_info'] AS sent,
        display_name, bio, location, contact_info, true AS sets_links,
        (SELECT list(category_id) FROM seller_categories WHERE seller_profile_id = p.id) AS links
    FROM seller_profiles p
    UNION ALL
    SELECT
        profile_id, step, sent_fields,
        body.display_name, body.bio, body.location, body.contact_info, category_ids IS NOT NULL,
        (SELECT list(id) FROM marketplace_categories WHERE list_contains(category_ids, id))
    FROM ({{maintenance/ordered_requests}})
    WHERE kind = 'update_profile' AND profile_id IN (SELECT id FROM seller_profiles)
)
SELECT
    id,
    last(display_name ORDER BY step) FILTER (list_contains(sent, 'display_name')) AS display_name,
    last(bio ORDER BY step) FILTER (list_contains(sent, 'bio')) AS bio,
    last(location ORDER BY step) FILTER (list_contains(sent, 'location')) AS location,
    last(contact_info ORDER BY step) FILTER (list_contains(sent, 'contact_info')) AS contact_info,
    coalesce(list_sort(last(links ORDER BY step) FILTER (sets_links)), []) AS linked_categories,
    count(*) - 1 AS updates_applied
FROM versions
GROUP BY id
