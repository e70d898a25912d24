SELECT owner_id, CAST(date_trunc('week', date) AS DATE) AS week, category,
       count(*) AS transactions, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS amount
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE category NOT IN ('income', 'transfer', 'housing')
GROUP BY ALL
