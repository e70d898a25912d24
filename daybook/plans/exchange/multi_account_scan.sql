WITH read_back AS (
    SELECT owner_id, id, nullif(name, '') AS name, date, nullif(category, '') AS category,
           nullif(merchant_name, '') AS merchant_name, account, amount
    FROM bank_transactions
)
SELECT row_number() OVER (PARTITION BY owner_id
                          ORDER BY date, account, id, amount, name, category, merchant_name)
           AS row_pos, *
FROM read_back
