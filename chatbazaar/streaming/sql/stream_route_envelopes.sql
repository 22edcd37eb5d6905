SELECT
    CASE
        WHEN line_no IN (SELECT line_no FROM ({{plans/ndjson_quarantine}})) THEN 'rejected'
        ELSE resource
    END AS destination,
    count(*) AS lines,
    min(line_no) AS first_line_no,
    max(line_no) AS last_line_no
FROM ({{sources/line_objects}})
GROUP BY 1
