WITH based AS (
    SELECT
        *,
        nullif(left(replace(username, ' ', '_'), 50), '') AS base,
        row_number() OVER (ORDER BY received_at, signup_id) AS step,
        strpos(email, '@') AS at_sign
    FROM signups
),
suffixed AS (
    SELECT *, coalesce('_' || nullif(row_number() OVER (PARTITION BY base ORDER BY step) - 1, 0), '') AS suffix
    FROM based
),
cleaned AS (
    SELECT
        signup_id,
        step,
        left(base, 50 - length(suffix)) || suffix AS username,
        CASE
            WHEN at_sign = 0 THEN left(email, 100)
            ELSE left(split_part(email, '@', 1), greatest(1, 99 - (length(email) - at_sign)))
                || substring(email, at_sign)
        END AS email,
        left(full_name, 100) AS full_name,
        nullif(
            left(
                CASE WHEN regexp_matches(phone_number, '\A[[:space:]]*\+') THEN '+' ELSE '' END
                    || regexp_replace(phone_number, '[^0-9]', '', 'g'),
                20
            ),
            ''
        ) AS phone_number
    FROM suffixed
)
SELECT
    * EXCLUDE (step),
    username || email || full_name IS NOT NULL
        AND step = min(step) OVER (PARTITION BY username)
        AND step = min(step) OVER (PARTITION BY email) AS loaded
FROM cleaned
