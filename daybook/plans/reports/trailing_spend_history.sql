WITH ledger AS {{ledger_of_all_dates}},
calendar AS (
    SELECT owner_id,
           CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM ledger
    GROUP BY owner_id
), spent AS (
    SELECT owner_id, date, sum(amount) AS amount FROM ledger WHERE is_variable GROUP BY ALL
), sums AS (
    SELECT owner_id, date,
           coalesce(sum(amount) OVER (days ROWS 7 PRECEDING), 0) AS week_sum,
           coalesce(sum(amount) OVER (days ROWS 84 PRECEDING), 0) AS quarter_sum
    FROM calendar
    LEFT JOIN spent USING (owner_id, date)
    WINDOW days AS (PARTITION BY owner_id ORDER BY date)
)
SELECT owner_id, date, CAST(week_sum AS DECIMAL(28, 2)) AS variable_week,
       {{above_average}} AS variable_delta
FROM sums
