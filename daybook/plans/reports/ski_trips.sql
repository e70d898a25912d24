WITH numbered AS (
    SELECT *, date - CAST(dense_rank() OVER (PARTITION BY owner_id ORDER BY date) AS INTEGER)
                  AS trip
    FROM {{ski_mart}}
), trips AS (
    SELECT owner_id, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date) AS ski_days, count(*) AS activity_count,
           sum(coalesce(total_elevation_gain, 0)) AS elevation_feet
    FROM numbered
    GROUP BY owner_id, trip
)
SELECT t.*, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28, 2)) AS variable_spend
FROM trips t
LEFT JOIN {{ledger_of_all_dates}} l
  ON l.owner_id = t.owner_id AND l.is_variable AND l.date BETWEEN t.first_date AND t.last_date
GROUP BY ALL
