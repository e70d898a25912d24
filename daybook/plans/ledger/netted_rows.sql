-- The given bank rows, each with the closest received repayment taken out.
WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no FROM $1
), closest AS (
    SELECT b.row_no, s.id AS shared_id, s.net_balance
    FROM numbered b
    JOIN shared_expenses s ON s.owner_id = b.owner_id
    WHERE b.name = 'Venmo' AND b.account = 'aspiration' AND b.amount < 0
      AND s.is_payment AND s.net_balance < 0
      AND abs(s.net_balance - b.amount) <= 1010 AND b.date - s.date BETWEEN 0 AND 20
    QUALIFY row_number() OVER (PARTITION BY b.row_no
                               ORDER BY abs(s.net_balance - b.amount), s.date DESC, s.id) = 1
)
SELECT owner_id, id, name, date, category, merchant_name, account, amount AS bank_amount, shared_id,
       CAST(coalesce(amount, 0) - coalesce(net_balance, 0) AS DECIMAL(18, 2)) AS amount
FROM numbered
LEFT JOIN closest USING (row_no)
