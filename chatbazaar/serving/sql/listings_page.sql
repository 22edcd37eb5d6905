WITH listed AS (
    SELECT
        row_number() OVER (ORDER BY i.created_at DESC NULLS FIRST, i.id) AS position,
        i.* REPLACE (d.images AS image_urls)
    FROM marketplace_items i
    JOIN ({{serving/listing_details}}) d ON d.id = i.id
)
{{serving/first_page}}
