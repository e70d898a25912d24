WITH people AS (
    SELECT record_id, unnest(users) AS person FROM expense_records
), shares AS (
    SELECT record_id, person.id AS user_id,
           CAST({{money_value person.net_balance}} AS DECIMAL(28, 2)) AS net,
           CAST({{money_value person.paid_share}} AS DECIMAL(28, 2)) AS paid,
           CAST({{money_value person.owed_share}} AS DECIMAL(28, 2)) AS owed
    FROM people
), sums AS (
    SELECT record_id, bool_or(net IS NULL OR paid IS NULL OR owed IS NULL) AS has_gap,
           sum(paid) AS all_paid, sum(owed) AS all_owed, bool_or(net <> paid - owed) AS wrong_net,
           count(user_id) > count(DISTINCT user_id) AS repeats
    FROM shares
    GROUP BY ALL
), checked AS (
    SELECT record_id, owner_id, id, {{money_value cost}} AS total,
           CASE WHEN has_gap IS NULL THEN ['no_users']
                WHEN has_gap OR total IS NULL THEN ['unreadable']
                ELSE [CASE WHEN all_paid <> total THEN 'paid_sum' END,
                      CASE WHEN all_owed <> total THEN 'owed_sum' END,
                      CASE WHEN wrong_net THEN 'net_balance' END,
                      CASE WHEN repeats THEN 'repeated_user' END] END AS problems
    FROM expense_records
    LEFT JOIN sums USING (record_id)
    WHERE deleted_at IS NULL
)
SELECT * FROM (SELECT record_id, owner_id, id, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
