SELECT
    id,
    data ->> '$.username' AS username,
    data ->> '$.email' AS email,
    TRY_CAST((data -> '$.is_active')::VARCHAR AS BOOLEAN) AS is_active,
    line_no AS last_line_no,
    count(*) OVER (PARTITION BY id) AS copies,
    count(DISTINCT data ->> '$.username') OVER (PARTITION BY id) > 1 AS renamed
FROM ({{sources/line_objects}})
WHERE resource = 'users' AND id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
