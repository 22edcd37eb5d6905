SELECT line_no, resource, id, data
FROM ({{sources/line_objects}})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource, id ORDER BY line_no DESC) = 1
