SELECT * EXCLUDE (chat_type, created_at) FROM ({{analytics/chat_statistics}})
