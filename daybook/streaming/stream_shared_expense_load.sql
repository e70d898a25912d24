SELECT i.* EXCLUDE (record_id), i.record_id
FROM {{shared_expense_ingest}} i
JOIN expense_records r ON r.record_id = i.record_id
ANTI JOIN shared_expenses s ON s.owner_id = i.owner_id AND s.id = i.id
QUALIFY row_number() OVER (PARTITION BY i.owner_id, i.id ORDER BY r.batch, i.record_id) = 1
