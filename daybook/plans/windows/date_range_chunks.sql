WITH days AS (
    SELECT window_id, owner_id, start_date, unnest(range(end_date - start_date + 1)) AS day_no
    FROM {{resolve_date_bounds}}
    WHERE step = 'extract' AND target = 'wearable' AND status = 'ok'
)
SELECT window_id, owner_id, CAST(day_no // 101 AS INTEGER) AS chunk_no,
       min(start_date + CAST(day_no AS INTEGER)) AS chunk_start,
       max(start_date + CAST(day_no AS INTEGER)) AS chunk_end
FROM days
GROUP BY ALL
