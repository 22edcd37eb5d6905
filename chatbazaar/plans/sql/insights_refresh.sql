SELECT
    'spark_top_users' AS table_name,
    (row_number() OVER (ORDER BY total_messages_sent DESC, user_id))::INTEGER AS position,
    username AS label,
    total_messages_sent AS total_messages,
    NULL::BIGINT AS unique_senders
FROM ({{analytics/user_statistics}})
QUALIFY position <= 20
UNION ALL
SELECT
    'spark_busy_chats',
    (row_number() OVER (ORDER BY total_messages DESC, chat_id))::INTEGER AS position,
    chat_name,
    total_messages,
    unique_senders
FROM ({{analytics/chat_statistics}})
QUALIFY position <= 20
UNION ALL
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY label))::INTEGER, label, total, senders
FROM (
    SELECT 'spark_message_type_mix', message_type, total_count, NULL
    FROM ({{analytics/message_type_summary}})
    UNION ALL
    SELECT 'spark_hourly_distribution', printf('%02d', hour), total_messages, NULL
    FROM ({{analytics/hourly_message_stats}})
    UNION ALL
    SELECT 'spark_daily_activity', date::VARCHAR, total_messages, unique_users
    FROM ({{analytics/daily_message_stats}})
) copies (name, label, total, senders)
