SELECT owner_id, count(*) AS paired_days, avg(sleep_hours) AS mean_sleep_hours,
       avg(resting_heart_rate) AS mean_resting_rate,
       CASE WHEN count(*) >= 3 AND max(sleep_hours) - min(sleep_hours) >= 1e-6
                 AND max(resting_heart_rate) - min(resting_heart_rate) >= 1e-6
            THEN corr(sleep_hours, resting_heart_rate) END AS correlation
FROM {{daily_vitals_of_all_dates}}
WHERE sleep_hours IS NOT NULL AND resting_heart_rate IS NOT NULL
GROUP BY owner_id
