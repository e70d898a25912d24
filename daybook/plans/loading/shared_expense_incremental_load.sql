SELECT owner_id, id, date, description, is_payment, cost, category, user_names, net_balance,
       paid_share, owed_share, group_id, group_name, is_new
FROM (SELECT *, false AS is_new FROM shared_expenses
      UNION ALL BY NAME
      SELECT i.*, r.batch, true AS is_new
      FROM {{shared_expense_ingest}} i JOIN expense_records r USING (record_id))
QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY is_new, batch, record_id) = 1
