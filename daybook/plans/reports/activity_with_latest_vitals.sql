WITH weights AS (
    SELECT owner_id, date, max(value) AS weight
    FROM daily_readings
    WHERE feed = 'body/weight' AND NOT isnan(value)
    GROUP BY ALL
), rates AS (
    SELECT owner_id, date, max(resting_heart_rate) AS resting_heart_rate
    FROM heart_days
    WHERE NOT isnan(resting_heart_rate)
    GROUP BY ALL
)
SELECT a.owner_id, a.id, a.date, w.date AS weight_date, w.weight, r.date AS heart_date,
       r.resting_heart_rate
FROM activities a
ASOF LEFT JOIN weights w ON w.owner_id = a.owner_id AND a.date >= w.date
ASOF LEFT JOIN rates r ON r.owner_id = a.owner_id AND a.date >= r.date
