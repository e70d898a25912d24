-- Every entry of every bank page, typed, with the reason if it is invalid.
WITH listed AS (
    SELECT page_id, owner_id, batch, account, unnest(transactions) AS entry,
           CAST(generate_subscripts(transactions, 1) - 1 AS INTEGER) AS entry_pos
    FROM bank_pages
), typed AS (
    SELECT *, entry.transaction_id AS id, entry.name AS name, entry.merchant_name AS merchant_name,
           {{day_value entry.date}} AS date, {{money_value entry.amount}} AS amount
    FROM listed
)
SELECT *,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN date IS NULL THEN 'bad_date'
            WHEN entry.amount IS NOT NULL AND amount IS NULL THEN 'bad_number' END AS reason
FROM typed
