-- Each day's mean of every vital, with no window.
PIVOT (FROM {{vitals_of_all_dates}} WHERE value IS NOT NULL)
ON type IN ('resting_heart_rate', 'sleep_hours', 'weight', 'bmi')
USING avg(value)
GROUP BY owner_id, date
