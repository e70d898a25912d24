SELECT owner_id, account, id, date, amount, CAST(mark - date AS INTEGER) AS days_late
FROM {{marked_bank_entries}}
ANTI JOIN {{bank_incremental_load}} USING (owner_id, account, id)
QUALIFY row_number() OVER (PARTITION BY owner_id, account, id
                           ORDER BY batch, page_id, entry_pos) = 1
