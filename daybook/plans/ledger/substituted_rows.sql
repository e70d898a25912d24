-- The given bank rows, once per expense that they can have paid, with its category and share.
SELECT b.owner_id, b.id, b.name, b.date, coalesce(s.category, b.category) AS category,
       b.merchant_name, b.account, coalesce(s.net_balance, b.amount) AS amount, s.id AS shared_id,
       coalesce(s.owed_share, b.amount) AS owed_amount
FROM $1 b
LEFT JOIN shared_expenses s ON {{is_purchase_match}}
