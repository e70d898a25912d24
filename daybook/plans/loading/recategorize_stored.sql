WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no FROM bank_transactions
)
SELECT owner_id, account, id, date, b.category AS old_category, r.category AS new_category, rule_id
FROM numbered b
JOIN category_rules r
  ON source = 'bank'
 AND (field = 'transaction_id' AND value = id OR field = 'name' AND value = name)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY field_rank, category_rank, rule_id) = 1
        AND old_category IS DISTINCT FROM new_category
