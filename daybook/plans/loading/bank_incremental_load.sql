SELECT owner_id, id, name, date, category, merchant_name, account, amount, is_new
FROM (SELECT *, false AS is_new FROM bank_transactions
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM {{marked_bank_entries}} WHERE date >= mark)
QUALIFY row_number() OVER (
    PARTITION BY owner_id, account, id
    ORDER BY is_new, batch, page_id, entry_pos, name, date, category, merchant_name, amount) = 1
