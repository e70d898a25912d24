-- Every configured window with its phrases resolved against the given day.
WITH phrases AS (
    SELECT * EXCLUDE (start_text, end_text), $1 AS as_of,
           translate(trim(COLUMNS(['start_text', 'end_text']), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM run_windows
)
SELECT window_id, owner_id, step, target,
       {{date_phrase_value start_text}} AS start_date,
       {{date_phrase_value end_text}} AS end_date,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'unreadable'
            WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS status
FROM phrases
