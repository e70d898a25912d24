WITH days AS (
    SELECT window_id, owner_id,
           CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
    FROM {{resolve_date_bounds}}
    WHERE step = 'transform' AND status = 'ok'
)
SELECT *, CAST(date_trunc('week', date) AS DATE) AS week,
       CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter
FROM days
