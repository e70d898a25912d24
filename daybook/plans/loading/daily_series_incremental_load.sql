SELECT owner_id, feed, date, value, min(id) AS stored_id
FROM (SELECT owner_id, feed, date, {{measure_value value}} AS value, id FROM daily_readings
      UNION ALL
      SELECT owner_id, feed, date, value, NULL
      FROM {{daily_series_entries}} e
      WHERE reason IS NULL
        AND date >= coalesce((SELECT max(date) FROM daily_readings s
                              WHERE s.owner_id = e.owner_id AND s.feed = e.feed),
                             DATE '2021-10-01'))
GROUP BY ALL
