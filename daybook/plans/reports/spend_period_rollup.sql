WITH grains AS (
    SELECT *, unnest(['week', 'month', 'quarter']) AS grain
    FROM {{ledger_of_all_dates}}
    WHERE is_variable
), levels AS (
    SELECT grain, CAST(date_trunc(grain, date) AS DATE) AS period_start, owner_id, amount,
           unnest([false, true]) AS is_total, unnest([category, NULL]) AS category
    FROM grains
)
SELECT grain, period_start, is_total, category, count(*) AS row_count,
       count(DISTINCT owner_id) AS owners,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS amount
FROM levels
GROUP BY ALL
