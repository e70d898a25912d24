WITH months AS (
    SELECT owner_id, month,
           -coalesce(sum(amount) FILTER (category = 'income'), 0) AS income,
           coalesce(sum(amount) FILTER (category = 'housing'), 0) AS housing,
           coalesce(sum(amount) FILTER (category = 'transfer'), 0) AS transfers,
           coalesce(sum(amount) FILTER (is_variable), 0) AS variable_spend
    FROM {{ledger_of_all_dates}}
    GROUP BY owner_id, month
), flows AS (
    SELECT *, income - housing - variable_spend AS saved,
           sum(income - housing - variable_spend) OVER (PARTITION BY owner_id ORDER BY month)
               AS saved_to_date
    FROM months
)
SELECT owner_id, month, CAST(COLUMNS(* EXCLUDE (owner_id, month)) AS DECIMAL(28, 2)) FROM flows
