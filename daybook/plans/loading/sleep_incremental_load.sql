SELECT owner_id, date, start_time, end_time, efficiency, minutes_asleep, awakenings_count,
       min(id) AS stored_id
FROM (SELECT owner_id, date, start_time, end_time, id,
             {{measure_value COLUMNS(['efficiency', 'minutes_asleep', 'awakenings_count'])}}
      FROM sleep_sessions
      UNION ALL BY NAME
      FROM {{sleep_entries}} e
      WHERE reason IS NULL
        AND date >= coalesce((SELECT max(date) FROM sleep_sessions s WHERE s.owner_id = e.owner_id),
                             DATE '2021-10-01'))
GROUP BY ALL
