-- Every line, with its resource and data object where it has them.
SELECT
    line_no,
    line,
    json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
    doc ->> '$.resource' AS resource,
    CASE WHEN json_type(doc, '$.data') = 'OBJECT' THEN doc -> '$.data' END AS data,
    CASE
        WHEN json_type(doc, '$.data.id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(doc ->> '$.data.id' AS BIGINT)
    END AS id
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM extract_lines)
