SELECT owner_id, source, feed, max(date) AS mark,
       CAST(DATE '2023-07-31' - max(date) AS INTEGER) AS days_behind
FROM {{stored_dates}}
GROUP BY owner_id, source, feed
