"""Input sources: Parquet tables, JDBC databases, paginated API responses and NDJSON."""
