SELECT owner_id, date, fat_burn, cardio, peak, resting_heart_rate, min(id) AS stored_id
FROM (SELECT owner_id, date, id,
             {{measure_value COLUMNS(['fat_burn', 'cardio', 'peak', 'resting_heart_rate'])}}
      FROM heart_days
      UNION ALL BY NAME
      FROM {{heart_entries}} e
      WHERE reason IS NULL
        AND date >= coalesce((SELECT max(date) FROM heart_days s WHERE s.owner_id = e.owner_id),
                             DATE '2021-10-01'))
GROUP BY ALL
