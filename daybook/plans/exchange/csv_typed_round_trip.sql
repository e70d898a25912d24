SELECT owner_id, id, date, nullif(description, '') AS description, is_payment, cost,
       nullif(category, '') AS category, user_names, net_balance, paid_share, owed_share, group_id,
       nullif(group_name, '') AS group_name
FROM shared_expenses
