WITH built AS (
    SELECT owner_id, 'skis' AS target, date FROM {{skis_of_all_dates}}
    UNION ALL SELECT owner_id, 'vitals', date FROM {{vitals_of_all_dates}}
    UNION ALL SELECT owner_id, 'ledger', date FROM {{ledger_of_all_dates}}
)
SELECT w.window_id, w.owner_id, w.target, count(b.date) AS row_count, min(b.date) AS first_date,
       max(b.date) AS last_date
FROM {{resolve_date_bounds}} w
LEFT JOIN built b
  ON b.owner_id = w.owner_id AND b.target = w.target AND b.date BETWEEN w.start_date AND w.end_date
WHERE w.step = 'transform' AND w.status = 'ok' AND w.target IN ('skis', 'vitals', 'ledger')
GROUP BY w.window_id, w.owner_id, w.target
