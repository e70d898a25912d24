WITH heart AS (
    SELECT owner_id, date, max({{measure_value COLUMNS(['fat_burn', 'cardio', 'peak'])}})
    FROM heart_days
    GROUP BY ALL
), miles AS (
    SELECT owner_id, date, max({{measure_value value}}) AS tracker_miles
    FROM daily_readings
    WHERE feed = 'activities/distance'
    GROUP BY ALL
), recorded AS (
    SELECT owner_id, CAST(date_trunc('week', date) AS DATE) AS date, id, max(moving_time) AS seconds
    FROM activities
    GROUP BY ALL
)
SELECT owner_id, CAST(date_trunc('week', date) AS DATE) AS week, sum(fat_burn) AS fat_burn,
       sum(cardio) AS cardio, sum(peak) AS peak, sum(tracker_miles) AS tracker_miles,
       count(id) AS activity_count, CAST(coalesce(sum(seconds), 0) AS BIGINT) AS moving_seconds
FROM (FROM heart UNION ALL BY NAME FROM miles UNION ALL BY NAME FROM recorded)
GROUP BY ALL
