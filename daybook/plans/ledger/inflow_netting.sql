SELECT owner_id, id, date, bank_amount, shared_id, amount FROM {{netted_rows bank_transactions}}
