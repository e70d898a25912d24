WITH unsettled AS {{settlement_anti_join}},
netted AS {{netted_rows unsettled}},
substituted AS {{substituted_rows netted}},
appended AS (FROM substituted UNION ALL BY NAME FROM {{shares_paid_by_others}}),
kept AS (FROM appended WHERE {{is_kept_name}}),
staged AS (
    SELECT owner_id, 0 AS stage_no, amount FROM bank_transactions
    UNION ALL SELECT owner_id, 1, amount FROM unsettled
    UNION ALL SELECT owner_id, 2, amount FROM netted
    UNION ALL SELECT owner_id, 3, amount FROM substituted
    UNION ALL SELECT owner_id, 4, amount FROM appended
    UNION ALL SELECT owner_id, 5, amount FROM kept
    UNION ALL SELECT owner_id, 6, amount FROM kept WHERE date BETWEEN '2023-04-19' AND '2023-07-12'
), expected AS (
    SELECT owner_id, unnest([0, 1, 2, 3, 4, 5, 6]) AS stage_no,
           unnest(['input', 'settlements_removed', 'inflows_netted', 'shares_substituted',
                   'shares_appended', 'names_excluded', 'windowed']) AS stage
    FROM (SELECT owner_id FROM bank_transactions UNION SELECT owner_id FROM shared_expenses)
)
SELECT owner_id, stage_no, stage, count(staged.owner_id) AS row_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount_total
FROM expected
LEFT JOIN staged USING (owner_id, stage_no)
GROUP BY ALL
