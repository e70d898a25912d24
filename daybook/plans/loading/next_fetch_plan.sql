WITH configured AS (
    SELECT owner_id, target AS source, min(start_date) AS start_date, max(end_date) AS end_date
    FROM {{windows_as_of DATE '2023-07-31'}}
    WHERE step = 'extract' AND status = 'ok'
    GROUP BY ALL
), feeds AS (
    SELECT owner_id, source,
           unnest(CASE source WHEN 'shared' THEN ['expenses']
                              WHEN 'activities' THEN ['activities']
                              WHEN 'wearable' THEN ['activities/heart', 'sleep',
                                  'activities/distance', 'body/weight', 'body/fat', 'body/bmi']
                  END) AS feed
    FROM configured
    UNION SELECT owner_id, 'bank', account FROM linked_accounts
    UNION SELECT owner_id, 'bank', account FROM bank_pages
), days AS (
    SELECT owner_id, source, feed, mark, coalesce(mark, start_date) AS first_day,
           CAST(unnest(range(end_date - coalesce(mark, start_date) + 1)) AS INTEGER) AS day_no
    FROM configured
    LEFT JOIN feeds USING (owner_id, source)
    LEFT JOIN (FROM {{high_water_marks}} WHERE source <> 'shared') USING (owner_id, source, feed)
)
SELECT owner_id, source, feed, mark IS NOT NULL AS is_incremental,
       CASE WHEN source = 'wearable' THEN day_no // 101 ELSE 0 END AS chunk_no,
       min(first_day + day_no) AS chunk_start, max(first_day + day_no) AS chunk_end
FROM days
GROUP BY ALL
