WITH new_bank AS {{bank_incremental_load}},
new_shared AS {{shared_expense_incremental_load}},
new_activities AS {{activity_incremental_load}},
new_heart AS {{heart_incremental_load}},
new_sleep AS {{sleep_incremental_load}},
new_readings AS {{daily_series_incremental_load}},
written AS (
    -- From here on, the names of the stored tables stand for the loaded ones.
    WITH bank_transactions AS (FROM new_bank), shared_expenses AS (FROM new_shared),
         activities AS (FROM new_activities), heart_days AS (FROM new_heart),
         sleep_sessions AS (FROM new_sleep), daily_readings AS (FROM new_readings)
    SELECT 'bank_transactions' AS table_name, owner_id, date, coalesce(amount, 0) AS amount
    FROM bank_transactions
    UNION ALL SELECT 'shared_expenses', owner_id, date, cost FROM shared_expenses
    UNION ALL SELECT 'activities', owner_id, date, NULL FROM activities
    UNION ALL SELECT 'heart_days', owner_id, date, NULL FROM heart_days
    UNION ALL SELECT 'sleep_sessions', owner_id, date, NULL FROM sleep_sessions
    UNION ALL SELECT 'daily_readings', owner_id, date, NULL FROM daily_readings
    UNION ALL SELECT 'skis', owner_id, date, NULL FROM {{ski_mart}}
    UNION ALL SELECT 'vitals', owner_id, date, NULL FROM {{vitals_of_all_dates}}
              WHERE date BETWEEN '2023-05-08' AND '2023-07-31'
    UNION ALL SELECT 'ledger', owner_id, date, coalesce(amount, 0) FROM {{ledger_of_all_dates}}
              WHERE date BETWEEN '2023-05-08' AND '2023-07-31'
)
SELECT table_name, owner_id, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_total
FROM written
GROUP BY ALL
