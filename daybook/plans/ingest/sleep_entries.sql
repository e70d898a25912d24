-- Every landed sleep session, typed, with the reason if it is invalid.
WITH fields AS (
    SELECT *, entry ->> 'dateOfSleep' AS day_text, entry ->> 'startTime' AS start_text,
           entry ->> 'endTime' AS end_text
    FROM {{fitness_entries}}
    WHERE feed = 'sleep'
)
SELECT response_id, entry_pos, owner_id, batch, feed,
       {{day_value day_text}} AS date,
       {{local_time_value start_text}} AS start_time,
       {{local_time_value end_text}} AS end_time,
       {{number_value entry -> 'efficiency'}} AS efficiency,
       {{number_value entry -> 'minutesAsleep'}} AS minutes_asleep,
       {{number_value entry -> 'awakeningsCount'}} AS awakenings_count,
       CASE WHEN date IS NULL
                 OR start_text IS NOT NULL AND start_time IS NULL
                 OR end_text IS NOT NULL AND end_time IS NULL
            THEN 'bad_date'
            WHEN {{is_bad_number entry -> 'efficiency'}}
                 OR {{is_bad_number entry -> 'minutesAsleep'}}
                 OR {{is_bad_number entry -> 'awakeningsCount'}}
            THEN 'bad_number' END AS reason
FROM fields
