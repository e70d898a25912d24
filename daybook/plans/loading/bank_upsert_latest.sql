WITH latest AS (
    SELECT owner_id, id, name, date, category, merchant_name, account, amount
    FROM {{marked_bank_entries}}
    QUALIFY row_number() OVER (PARTITION BY owner_id, account, id
                               ORDER BY batch DESC, page_id DESC, entry_pos DESC) = 1
)
SELECT DISTINCT l.*, CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM latest l
LEFT JOIN bank_transactions s ON s.owner_id = l.owner_id AND s.account = l.account AND s.id = l.id
WHERE s.name IS DISTINCT FROM l.name OR s.date IS DISTINCT FROM l.date
   OR s.merchant_name IS DISTINCT FROM l.merchant_name OR s.amount IS DISTINCT FROM l.amount
