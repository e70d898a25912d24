SELECT owner_id, id, name, date, category, merchant_name, account, amount, page_id
FROM {{marked_bank_entries}}
ANTI JOIN bank_transactions USING (owner_id, account, id)
QUALIFY row_number() OVER (PARTITION BY owner_id, account, id
                           ORDER BY batch, page_id, entry_pos) = 1
