SELECT
    i.id,
    i.title,
    i.price,
    i.status,
    CASE
        WHEN json_type(doc) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$[*]'))
        THEN json_extract_string(doc, '$[*]')
    END AS images,
    u.seller,
    m.message
FROM (SELECT *, CASE WHEN json_valid(image_urls) THEN image_urls END AS doc FROM marketplace_items) i
LEFT JOIN (SELECT id, struct_pack(id, username, full_name) AS seller FROM users) u
    ON u.id = i.seller_id
LEFT JOIN (SELECT DISTINCT id, struct_pack(id, content, sent_at) AS message FROM messages) m
    ON m.id = i.message_id
