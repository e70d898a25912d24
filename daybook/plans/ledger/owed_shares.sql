-- The owner's share of every expense that others paid, in the shape of a bank row.
SELECT owner_id, CAST(id AS VARCHAR) AS id, description AS name, date, category,
       CAST(NULL AS VARCHAR) AS merchant_name, 'splitwise' AS account, owed_share AS amount
FROM shared_expenses
WHERE paid_share = 0 AND net_balance IS NOT NULL AND NOT is_payment
