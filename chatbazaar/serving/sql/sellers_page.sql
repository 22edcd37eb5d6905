WITH declared AS (
    SELECT
        seller_profile_id AS id,
        list(category_id ORDER BY category_id) AS category_ids,
        list(c ORDER BY c.id) FILTER (c.id IS NOT NULL) AS categories
    FROM seller_categories LEFT JOIN marketplace_categories c ON c.id = category_id
    GROUP BY 1
),
listed AS (
    SELECT
        row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
        seller_profiles.*,
        coalesce(category_ids, []) AS category_ids,
        coalesce(categories, []) AS categories
    FROM seller_profiles LEFT JOIN declared USING (id)
)
{{serving/first_page}}
