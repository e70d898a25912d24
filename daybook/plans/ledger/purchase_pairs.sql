-- Every pair of a stored bank row and an expense that it can have paid.
SELECT b.owner_id, b.id, b.date, s.id AS shared_id, abs(s.paid_share - b.amount) AS amount_gap,
       abs(b.date - s.date) AS day_gap
FROM bank_transactions b
JOIN shared_expenses s ON {{is_purchase_match}}
