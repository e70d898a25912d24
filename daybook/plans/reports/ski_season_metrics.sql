SELECT owner_id, count(DISTINCT date) AS ski_days,
       count(DISTINCT date) FILTER (type = 'backcountry_ski') AS tour_days,
       max(max_speed) AS max_speed,
       sum(coalesce(total_elevation_gain, 0)) AS total_elevation,
       avg(coalesce(total_elevation_gain, 0)) FILTER (type = 'alpine_ski') AS elevation_per_alpine
FROM {{ski_mart}}
GROUP BY owner_id
