WITH versions AS (
    SELECT *, true AS is_stored FROM shared_expenses
    UNION ALL BY NAME
    SELECT i.*, r.batch FROM {{shared_expense_ingest}} i JOIN expense_records r USING (record_id)
    UNION ALL BY NAME
    SELECT owner_id, id, batch, record_id, deleted_at
    FROM expense_records WHERE deleted_at IS NOT NULL
)
SELECT owner_id, id, date, description, is_payment, cost, category, user_names, net_balance,
       paid_share, owed_share, group_id, group_name,
       CASE WHEN is_stored THEN 'stored'
            WHEN bool_or(is_stored) OVER (PARTITION BY owner_id, id) THEN 'refreshed'
            ELSE 'new' END AS origin
FROM versions
QUALIFY row_number() OVER (PARTITION BY owner_id, id
                           ORDER BY batch DESC NULLS LAST, record_id DESC) = 1
        AND deleted_at IS NULL
