-- The ledger with no window, with the match and the owed amount of the third step.
WITH unsettled AS {{settlement_anti_join}},
netted AS {{netted_rows unsettled}},
appended AS (
    FROM {{substituted_rows netted}}
    UNION ALL BY NAME
    SELECT *, amount AS owed_amount FROM {{owed_shares}}
)
SELECT owner_id, id, name, date, category, account, merchant_name, amount,
       category IS NULL OR category NOT IN ('income', 'transfer', 'housing') AS is_variable,
       CAST(date_trunc('week', date) AS DATE) AS week,
       CAST(date_trunc('month', date) AS DATE) AS month,
       shared_id, owed_amount
FROM appended
WHERE {{is_kept_name}}
