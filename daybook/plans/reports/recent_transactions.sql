SELECT owner_id,
       CAST(row_number() OVER (PARTITION BY owner_id
                               ORDER BY date DESC, id, l.amount, category, name, account)
            AS INTEGER) AS row_pos,
       date, name, account, category, CAST(trunc(l.amount) AS BIGINT) AS amount
FROM {{reconciled_ledger}} l
QUALIFY row_pos <= 50
