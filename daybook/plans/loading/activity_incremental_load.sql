WITH stored AS (
    SELECT owner_id, id, date, start_date, name, type, moving_time, elapsed_time, false AS is_new,
           {{measure_value COLUMNS(['distance', 'total_elevation_gain', 'elev_high', 'elev_low',
                           'average_speed', 'max_speed'])}}
    FROM activities
), candidates AS (
    SELECT *, true AS is_new
    FROM {{activity_entries}} e
    WHERE reason IS NULL
      AND date >= coalesce((SELECT max(date) FROM activities s WHERE s.owner_id = e.owner_id),
                           DATE '2021-10-01')
)
SELECT owner_id, id, date, start_date, name, type, distance, moving_time, elapsed_time,
       total_elevation_gain, elev_high, elev_low, average_speed, max_speed, is_new
FROM (FROM stored UNION ALL BY NAME FROM candidates)
QUALIFY row_number() OVER (
    PARTITION BY owner_id, id
    ORDER BY is_new, batch, response_id, entry_pos, date, start_date, name, type, distance,
             moving_time, elapsed_time, total_elevation_gain, elev_high, elev_low, average_speed,
             max_speed) = 1
