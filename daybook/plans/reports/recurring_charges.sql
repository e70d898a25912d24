WITH charges AS (
    SELECT owner_id, name, date, max(amount) AS amount
    FROM bank_transactions
    WHERE name IS NOT NULL AND amount > 0
    GROUP BY ALL
), stepped AS (
    SELECT *, date - lag(date) OVER payee BETWEEN 27 AND 33
              AND abs(amount - lag(amount) OVER payee) <= lag(amount) OVER payee * 0.1 AS continues
    FROM charges
    WINDOW payee AS (PARTITION BY owner_id, name ORDER BY date)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true)
                  OVER (PARTITION BY owner_id, name ORDER BY date) AS series
    FROM stepped
)
SELECT owner_id, name, min(date) AS first_date, max(date) AS last_date, count(*) AS charges,
       arg_max(amount, date) AS last_amount, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM numbered
GROUP BY owner_id, name, series
HAVING count(*) >= 3
