SELECT * EXCLUDE (is_active, created_at) FROM ({{analytics/user_statistics}})
