WITH rows AS (
    SELECT owner_id, 'bank' AS source, account AS feed, date, to_json(id) AS identity, landed,
           row_number() OVER (ORDER BY landed NULLS FIRST, batch, page_id, entry_pos, name, date)
               AS precedence
    FROM (FROM bank_transactions
          UNION ALL BY NAME SELECT *, true AS landed FROM {{marked_bank_entries}})
    UNION ALL
    SELECT owner_id, 'shared', 'expenses', date, to_json(id), landed,
           row_number() OVER (ORDER BY landed NULLS FIRST, batch, record_id)
    FROM (FROM shared_expenses UNION ALL BY NAME
          SELECT i.*, batch, true AS landed
          FROM {{shared_expense_ingest}} i JOIN expense_records USING (record_id))
    UNION ALL
    SELECT owner_id, 'activities', 'activities', date, to_json(id), landed,
           row_number() OVER (ORDER BY landed NULLS FIRST, batch, response_id, entry_pos, date)
    FROM (FROM activities UNION ALL BY NAME
          SELECT *, true AS landed FROM {{activity_entries}} WHERE reason IS NULL)
    UNION ALL
    SELECT owner_id, 'wearable', feed, date, json_array(date, {{measure_value value}} + 0),
           landed, 0
    FROM (FROM daily_readings UNION ALL BY NAME
          SELECT *, true AS landed FROM {{daily_series_entries}} WHERE reason IS NULL)
    UNION ALL
    SELECT owner_id, 'wearable', 'activities/heart', date,
           json_array(date, {{measure_value fat_burn}} + 0, {{measure_value cardio}} + 0,
                      {{measure_value peak}} + 0,
                      {{measure_value resting_heart_rate}} + 0), landed, 0
    FROM (FROM heart_days UNION ALL BY NAME
          SELECT *, true AS landed FROM {{heart_entries}} WHERE reason IS NULL)
    UNION ALL
    SELECT owner_id, 'wearable', 'sleep', date,
           json_array(date, start_time, end_time, {{measure_value efficiency}} + 0,
                      {{measure_value minutes_asleep}} + 0, {{measure_value awakenings_count}} + 0),
           landed, 0
    FROM (FROM sleep_sessions UNION ALL BY NAME
          SELECT *, true AS landed FROM {{sleep_entries}} WHERE reason IS NULL)
), judged AS (
    SELECT r.*, landed IS NULL OR first_day IS NOT NULL
               AND (r.source = 'shared' OR r.date >= coalesce(mark, first_day)
                    AND (r.source = 'activities' OR r.date <= last_day)) AS is_merged
    FROM rows r
    LEFT JOIN (SELECT owner_id, target AS source, min(start_date) AS first_day,
                      max(end_date) AS last_day
               FROM {{windows_as_of DATE '2023-07-31'}}
               WHERE step = 'extract' AND status = 'ok'
               GROUP BY ALL) USING (owner_id, source)
    LEFT JOIN {{high_water_marks}} USING (owner_id, source, feed)
), ranked AS (
    SELECT *, is_merged AND row_number() OVER (
                  PARTITION BY owner_id, source, feed, identity, is_merged
                  ORDER BY landed NULLS FIRST, precedence) = 1 AS wins
    FROM judged
)
SELECT owner_id, source, feed, count(*) FILTER (NOT is_merged) AS skipped,
       count(*) FILTER (wins AND landed) AS added, count(*) FILTER (wins) AS row_count,
       min(date) FILTER (wins) AS first_date, max(date) FILTER (wins) AS last_date
FROM ranked
GROUP BY ALL
