SELECT hour(sent_utc)::INTEGER AS hour, count(*) AS total_messages
FROM ({{sources/visible_messages}})
WHERE sent_at IS NOT NULL
GROUP BY ALL
