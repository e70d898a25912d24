-- Every live expense record, typed, with the reason if it is invalid.
WITH live AS (
    SELECT *, list_filter(users, lambda u: u.id = viewer.id)[1] AS own
    FROM expense_records
    WHERE deleted_at IS NULL
), typed AS (
    SELECT record_id, owner_id, batch, id, description, group_id, own,
           CAST({{local_time_value live.date}} AS DATE) AS date,
           coalesce(payment, false) AS is_payment,
           {{money_value live.cost}} AS cost,
           category.name AS label,
           coalesce(list_transform(users, lambda u: u.first_name), []) AS user_names,
           {{money_value own.net_balance}} AS net_balance,
           {{money_value own.paid_share}} AS paid_share,
           {{money_value own.owed_share}} AS owed_share
    FROM live
)
SELECT *,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN date IS NULL THEN 'bad_date'
            WHEN cost IS NULL
                 OR own IS NOT NULL
                    AND (net_balance IS NULL OR paid_share IS NULL OR owed_share IS NULL)
            THEN 'bad_number' END AS reason
FROM typed
