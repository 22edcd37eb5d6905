WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item'),
places AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT side, id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY side, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM places JOIN widths ON width > 0 AND (side = 'document' OR width = least(n_words, 10))
    QUALIFY place + width - 1 <= n_words
),
hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.place, own.place + own.width)) AS place
    FROM windows own JOIN windows item USING (phrase)
    WHERE own.side = 'document' AND item.side = 'item'
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE side = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
