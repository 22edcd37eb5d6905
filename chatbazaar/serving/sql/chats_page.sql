WITH listed AS (
    SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position, *
    FROM chats
)
{{serving/first_page}}
