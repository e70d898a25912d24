WITH unique_bank AS (
    FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY owner_id, account, id
                               ORDER BY name, date, category, merchant_name, amount) = 1
),
revised AS (WITH bank_transactions AS (FROM unique_bank) FROM {{bank_upsert_latest}}),
new_bank AS (
    FROM unique_bank ANTI JOIN revised USING (owner_id, account, id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (action) FROM revised
),
new_shared AS {{expense_change_merge}}
FROM {{ledger_changes}}
