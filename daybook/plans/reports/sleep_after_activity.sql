WITH described AS (
    SELECT owner_id, hours,
           CASE WHEN EXISTS (FROM {{skis_of_all_dates}} a
                             WHERE a.owner_id = n.owner_id AND a.date = n.date - 1) THEN 'ski'
                WHEN EXISTS (FROM activities a
                             WHERE a.owner_id = n.owner_id AND a.date = n.date - 1) THEN 'active'
                ELSE 'rest' END AS day_before
    FROM {{nightly_hours}} n
)
SELECT owner_id, day_before, count(*) AS nights, avg(hours) AS mean_hours
FROM described
GROUP BY ALL
