SELECT owner_id, id, name, date, category, merchant_name, account, amount
FROM bank_transactions
ANTI JOIN {{settlement_match}} USING (owner_id, id)
