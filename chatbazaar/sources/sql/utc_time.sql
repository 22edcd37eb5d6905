-- The ISO 8601 text in time_text as a UTC time, or null.
CASE
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+') THEN TRY_CAST(time_text AS TIMESTAMP)
    WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
    THEN TRY_CAST(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
END
