SELECT owner_id, month, count(shared_id) AS matched_rows,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS net_basis,
       CAST(sum(coalesce(owed_amount, 0)) AS DECIMAL(28, 2)) AS owed_basis
FROM {{ledger_of_all_dates}}
WHERE is_variable
GROUP BY ALL
