WITH present AS (
    SELECT owner_id, 'activities/heart' AS feed, date FROM heart_days
    UNION
    SELECT owner_id, feed, date FROM daily_readings
), stepped AS (
    SELECT *, lead(date) OVER (PARTITION BY owner_id, feed ORDER BY date) AS next_date FROM present
)
SELECT owner_id, feed, date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - date - 1 AS INTEGER) AS missing_days
FROM stepped
WHERE next_date > date + 1
