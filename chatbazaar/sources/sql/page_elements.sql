-- Every element of every good response.
SELECT
    *,
    CASE
        WHEN json_type(data, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data ->> '$.id' AS BIGINT)
    END AS id
FROM (
    SELECT fetch_id, resource, unnest(items) AS data, generate_subscripts(items, 1) AS place
    FROM ({{sources/responses}})
)
