-- The length of each owner's longest sleep per day.
SELECT owner_id, date, max(minutes_asleep) / 60 AS hours
FROM sleep_sessions
WHERE NOT isnan(minutes_asleep)
GROUP BY ALL
