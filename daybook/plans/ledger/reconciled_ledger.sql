SELECT * EXCLUDE (shared_id, owed_amount)
FROM {{ledger_of_all_dates}}
WHERE date BETWEEN '2023-04-19' AND '2023-07-12'
