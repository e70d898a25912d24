WITH new_bank AS {{bank_incremental_load}},
new_shared AS {{shared_expense_incremental_load}}
FROM {{ledger_changes}}
