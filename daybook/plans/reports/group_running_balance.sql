WITH days AS (
    SELECT owner_id, group_id, date, count(*) AS entries,
           CAST(sum(net_balance) AS DECIMAL(28, 2)) AS day_net
    FROM (SELECT DISTINCT ON (owner_id, id) * FROM shared_expenses)
    WHERE group_id IS NOT NULL AND net_balance IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(sum(day_net) OVER (PARTITION BY owner_id, group_id ORDER BY date)
               AS DECIMAL(28, 2)) AS balance
FROM days
