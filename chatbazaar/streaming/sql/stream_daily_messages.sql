{{analytics/daily_message_stats}}
