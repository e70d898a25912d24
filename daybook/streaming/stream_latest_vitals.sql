WITH heart_days AS (FROM {{heart_entries}} WHERE reason IS NULL),
sleep_sessions AS (FROM {{sleep_entries}} WHERE reason IS NULL),
daily_readings AS (FROM {{daily_series_entries}} WHERE reason IS NULL)
SELECT owner_id, type, date, value
FROM {{vitals_of_all_dates}}
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner_id, type ORDER BY date DESC, value DESC) = 1
