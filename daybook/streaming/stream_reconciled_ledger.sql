FROM {{reconciled_ledger}}
