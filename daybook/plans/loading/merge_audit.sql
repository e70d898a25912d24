WITH counted AS (
    SELECT owner_id, account, count(*) FILTER (is_stored) AS stored_rows,
           count(*) FILTER (NOT is_stored) AS fetched_rows, count(DISTINCT id) AS kept_rows,
           count(DISTINCT id) - count(DISTINCT id) FILTER (is_stored) AS new_rows
    FROM (SELECT owner_id, account, id, true AS is_stored FROM bank_transactions
          UNION ALL
          SELECT owner_id, account, id, false FROM {{marked_bank_entries}} WHERE date >= mark)
    GROUP BY owner_id, account
)
SELECT *, stored_rows + fetched_rows - kept_rows AS dropped_rows FROM counted
