-- The vitals table with no window.
SELECT owner_id, date, 'resting_heart_rate' AS type, {{measure_value resting_heart_rate}} AS value
FROM heart_days
UNION ALL
SELECT owner_id, date, 'sleep_hours', {{measure_value minutes_asleep}} / 60 FROM sleep_sessions
UNION ALL
SELECT owner_id, date, 'weight', {{measure_value value}}
FROM daily_readings WHERE feed = 'body/weight'
UNION ALL
SELECT owner_id, date, 'bmi', {{measure_value value}}
FROM daily_readings WHERE feed = 'body/bmi'
