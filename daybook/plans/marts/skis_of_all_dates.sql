-- The ski table with no season.
SELECT owner_id, id, date, {{snake_case_type}} AS type,
       {{measure_value total_elevation_gain}} * 3.280839895 AS total_elevation_gain,
       {{measure_value max_speed}} * 2.2369362921 AS max_speed
FROM activities
WHERE {{snake_case_type}} IN ('backcountry_ski', 'alpine_ski', 'snowboard')
