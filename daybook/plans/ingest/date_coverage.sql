SELECT owner_id, account, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, count(*) AS entries
FROM {{bank_entries}}
WHERE reason IS NULL
GROUP BY ALL
