SELECT * EXCLUDE (owed_amount) FROM {{substituted_rows bank_transactions}}
