WITH daily AS (
    SELECT owner_id, type, date, avg(value) AS value
    FROM {{vitals_of_all_dates}}
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, count(b.value) AS baseline_days, avg(b.value) AS baseline_mean,
       min(b.value) AS baseline_min, max(b.value) AS baseline_max
FROM daily d
LEFT JOIN daily b
  ON b.owner_id = d.owner_id AND b.type = d.type AND b.date BETWEEN d.date - 28 AND d.date - 1
GROUP BY ALL
