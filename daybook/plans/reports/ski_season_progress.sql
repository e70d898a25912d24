WITH days AS (
    SELECT owner_id, date, sum(coalesce(total_elevation_gain, 0)) AS total_elevation_gain,
           max(max_speed) AS max_speed
    FROM {{ski_mart}}
    GROUP BY ALL
)
SELECT *, CAST(trunc(sum(total_elevation_gain) OVER (PARTITION BY owner_id ORDER BY date))
               AS BIGINT) AS season_elevation_gain
FROM days
