SELECT owner_id, account, id,
       count(DISTINCT (name, date, category, merchant_name, amount)) AS versions,
       count(*) AS stored_rows, min(amount) AS least_amount, max(amount) AS greatest_amount
FROM bank_transactions
GROUP BY ALL
HAVING versions > 1
