SELECT 'hour' AS dimension, printf('%02d', hour) AS bucket, total_messages
FROM ({{analytics/hourly_message_stats}})
UNION ALL
SELECT 'type', * FROM ({{analytics/message_type_summary}})
