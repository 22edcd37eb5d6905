WITH listed AS (
    SELECT row_number() OVER (ORDER BY sent_at DESC NULLS FIRST, id) AS position, * EXCLUDE (sent_utc)
    FROM ({{sources/visible_messages}})
)
{{serving/first_page}}
