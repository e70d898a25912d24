WITH filled AS (
    SELECT count(*) AS row_count,
           count(COLUMNS(['id', 'owner_id', 'moving_time', 'elapsed_time', 'date', 'start_date'])),
           count(nullif(COLUMNS(['name', 'type']), '')),
           count({{measure_value COLUMNS(['distance', 'total_elevation_gain', 'elev_high',
                                          'elev_low', 'average_speed', 'max_speed'])}})
    FROM activities
)
SELECT column_name,
       CASE WHEN filled_rows = 0 OR column_name IN ('name', 'type') THEN 'text'
            WHEN column_name IN ('id', 'owner_id', 'moving_time', 'elapsed_time') THEN 'whole'
            WHEN column_name = 'date' THEN 'date'
            WHEN column_name = 'start_date' THEN 'timestamp'
            ELSE 'fraction' END AS kind,
       row_count, filled_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_rows)
