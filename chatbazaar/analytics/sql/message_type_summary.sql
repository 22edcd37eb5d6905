SELECT coalesce(message_type, 'text') AS message_type, count(*) AS total_count
FROM ({{sources/visible_messages}})
GROUP BY 1
