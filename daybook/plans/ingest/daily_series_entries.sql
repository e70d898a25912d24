-- Every landed daily reading, typed, with the reason if it is invalid.
WITH fields AS (
    SELECT *, entry ->> 'dateTime' AS day_text
    FROM {{fitness_entries}}
    WHERE feed IN ('activities/distance', 'body/weight', 'body/fat', 'body/bmi')
)
SELECT response_id, entry_pos, owner_id, batch, feed,
       {{day_value day_text}} AS date,
       {{number_value entry -> 'value'}} AS value,
       CASE WHEN date IS NULL THEN 'bad_date'
            WHEN {{is_bad_number entry -> 'value'}} THEN 'bad_number' END AS reason
FROM fields
