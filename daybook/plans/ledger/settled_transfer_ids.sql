WITH new_bank AS {{bank_incremental_load}}, new_shared AS {{shared_expense_incremental_load}}
SELECT DISTINCT owner_id, id
FROM (WITH bank_transactions AS (FROM new_bank), shared_expenses AS (FROM new_shared)
      FROM {{settlement_match}})
