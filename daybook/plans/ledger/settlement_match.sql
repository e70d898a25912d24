SELECT b.owner_id, b.id, b.name, b.date, b.amount, s.id AS shared_id, s.date AS shared_date,
       s.description, s.net_balance, s.group_name, s.user_names
FROM bank_transactions b
JOIN shared_expenses s ON s.owner_id = b.owner_id
WHERE b.name = 'Venmo' AND b.account = 'aspiration' AND b.amount > 0
  AND s.is_payment AND s.net_balance > 0
  AND abs(s.net_balance - b.amount) <= 1 AND b.date - s.date BETWEEN 0 AND 2
