WITH new_ledger AS (
    WITH bank_transactions AS (FROM new_bank), shared_expenses AS (FROM new_shared)
    FROM {{ledger_of_all_dates}}
)
SELECT * EXCLUDE (shared_id, owed_amount, change), CAST(sum(change) AS BIGINT) AS row_change
FROM (SELECT *, 1 AS change FROM new_ledger UNION ALL SELECT *, -1 FROM {{ledger_of_all_dates}})
WHERE date BETWEEN '2023-05-08' AND '2023-07-31'
GROUP BY ALL
HAVING row_change <> 0
