SELECT owner_id, week, category, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS amount
FROM {{reconciled_ledger}}
WHERE is_variable AND category IS NOT NULL
GROUP BY ALL
