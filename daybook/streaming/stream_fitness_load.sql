WITH landed AS (
    SELECT owner_id, feed, id FROM {{activity_entries}} WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (response_id, entry_pos, batch, reason)
    FROM ({{daily_series_entries}}
          UNION ALL BY NAME {{heart_entries}}
          UNION ALL BY NAME {{sleep_entries}})
    WHERE reason IS NULL
), stored AS (
    SELECT owner_id, 'activities' AS feed, id FROM activities
    UNION ALL BY NAME
    SELECT owner_id, feed, date, {{measure_value value}} AS value FROM daily_readings
    UNION ALL BY NAME
    SELECT owner_id, 'activities/heart' AS feed, date,
           {{measure_value COLUMNS(['fat_burn', 'cardio', 'peak', 'resting_heart_rate'])}}
    FROM heart_days
    UNION ALL BY NAME
    SELECT owner_id, 'sleep' AS feed, date, start_time, end_time,
           {{measure_value COLUMNS(['efficiency', 'minutes_asleep', 'awakenings_count'])}}
    FROM sleep_sessions
), contents AS (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (NOT is_stored) AS entries,
           NOT bool_or(is_stored) AS is_new
    FROM (SELECT *, false AS is_stored FROM landed
          UNION ALL BY NAME SELECT *, true AS is_stored FROM stored)
    GROUP BY ALL
)
SELECT owner_id, feed, responses, CAST(coalesce(sum(entries), 0) AS BIGINT) AS valid_entries,
       count(*) FILTER (is_new) AS appended
FROM (SELECT owner_id, feed, count(*) AS responses FROM fitness_responses GROUP BY ALL)
LEFT JOIN contents USING (owner_id, feed)
GROUP BY ALL
