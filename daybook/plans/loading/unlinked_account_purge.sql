WITH linked_bank AS (FROM bank_transactions SEMI JOIN linked_accounts USING (owner_id, account)),
linked_pages AS (FROM bank_pages SEMI JOIN linked_accounts USING (owner_id, account)),
linked_ledger AS (WITH bank_transactions AS (FROM linked_bank) FROM {{reconciled_ledger}}),
rows AS (
    SELECT 'bank_transactions' AS table_name, false AS is_after, owner_id, amount
    FROM bank_transactions
    UNION ALL SELECT 'bank_transactions', true, owner_id, amount FROM linked_bank
    UNION ALL SELECT 'bank_pages', false, owner_id, NULL FROM bank_pages
    UNION ALL SELECT 'bank_pages', true, owner_id, NULL FROM linked_pages
    UNION ALL SELECT 'ledger', false, owner_id, amount FROM {{reconciled_ledger}}
    UNION ALL SELECT 'ledger', true, owner_id, amount FROM linked_ledger
)
SELECT table_name, owner_id, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       CAST(CASE WHEN table_name != 'bank_pages'
                 THEN coalesce(sum(amount) FILTER (NOT is_after), 0) END
            AS DECIMAL(28, 2)) AS amount_before,
       CAST(CASE WHEN table_name != 'bank_pages'
                 THEN coalesce(sum(amount) FILTER (is_after), 0) END
            AS DECIMAL(28, 2)) AS amount_after
FROM rows
GROUP BY table_name, owner_id
