SELECT
    run_no,
    count(i.id) AS total_items,
    count(*) FILTER (i.status = 'active') AS active_items,
    count(*) FILTER (i.status = 'sold') AS sold_items,
    count(*) FILTER (i.status = 'cancelled') AS cancelled_items,
    coalesce(sum(i.price) FILTER (i.status = 'sold'), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(round(avg(i.price * 100)) / 100, 0)::DECIMAL(10, 2) AS average_price,
    'success' AS status
FROM (
    VALUES (1, TIMESTAMPTZ '2024-07-01 00:00:00+00'), (2, TIMESTAMPTZ '2024-10-01 00:00:00+00'), (3, NULL)
) runs (run_no, cutoff)
LEFT JOIN marketplace_items i ON cutoff IS NULL OR i.created_at < cutoff
GROUP BY run_no
