{{analytics/daily_marketplace_stats}}
