WITH skiing AS (
    SELECT owner_id,
           unnest(['Tour Days', 'Max Speed', 'Ski Days', 'Elevation', 'Elevation / Alpine'])
               AS label,
           unnest([tour_days, max_speed, ski_days, total_elevation, elevation_per_alpine]) AS figure
    FROM {{ski_season_metrics}}
), spending AS (
    SELECT owner_id, unnest(['Weekly Restaurant Spend', 'Weekly Variable Spend']) AS label,
           unnest([restaurant_week, variable_week]) AS figure,
           unnest([restaurant_delta, variable_delta]) AS delta
    FROM {{trailing_spend_metrics}}
)
SELECT owner_id, 'Skiing' AS tab, label, {{whole_text figure}} AS value_text, NULL AS delta_text
FROM skiing
UNION ALL
SELECT owner_id, 'Spending', label, '$' || {{whole_text figure}}, {{whole_text delta}} FROM spending
UNION ALL
SELECT owner_id, 'Health',
       CASE type WHEN 'resting_heart_rate' THEN 'Resting Heart Rate' WHEN 'weight' THEN 'Weight'
                 WHEN 'sleep_hours' THEN 'Sleep Hours' ELSE 'Bmi' END,
       printf('%.1f', value), NULL
FROM {{latest_vitals}}
