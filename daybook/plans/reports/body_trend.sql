WITH daily AS (
    SELECT owner_id, feed, date, avg(value) AS value
    FROM daily_readings
    WHERE feed IN ('body/weight', 'body/fat', 'body/bmi') AND NOT isnan(value)
    GROUP BY ALL
)
SELECT *, list_reduce(list(value) OVER (PARTITION BY owner_id, feed ORDER BY date),
                      lambda trend, reading: 0.9 * trend + 0.1 * reading) AS trend
FROM daily
