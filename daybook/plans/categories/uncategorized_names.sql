WITH names AS (
    SELECT owner_id, name, count(*) AS transactions,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS amount, max(date) AS last_date
    FROM bank_transactions
    WHERE category IS NULL AND name IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT owner_id,
       CAST(row_number() OVER (PARTITION BY owner_id ORDER BY amount DESC, name) AS INTEGER)
           AS row_pos,
       name, transactions, amount, last_date
FROM names
QUALIFY row_pos <= 10
