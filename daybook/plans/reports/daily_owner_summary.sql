WITH spent AS (
    SELECT owner_id, date, sum(amount) FILTER (is_variable) AS amount
    FROM {{reconciled_ledger}}
    GROUP BY ALL
), sport AS (
    SELECT owner_id, date, count(*) AS outings, sum(moving_time) AS seconds
    FROM activities
    WHERE date BETWEEN '2023-04-19' AND '2023-07-12'
    GROUP BY ALL
), health AS {{vitals_daily_pivot}},
calendar AS (
    SELECT owner_id, DATE '2023-04-19' + CAST(unnest(range(85)) AS INTEGER) AS date
    FROM (SELECT owner_id FROM spent UNION SELECT owner_id FROM sport
          UNION SELECT owner_id FROM health)
)
SELECT owner_id, date, CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS variable_spend,
       coalesce(outings, 0) AS activity_count,
       CAST(coalesce(seconds, 0) AS BIGINT) AS moving_seconds,
       resting_heart_rate, sleep_hours, weight, bmi
FROM calendar
LEFT JOIN spent USING (owner_id, date)
LEFT JOIN sport USING (owner_id, date)
LEFT JOIN health USING (owner_id, date)
