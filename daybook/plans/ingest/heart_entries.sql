-- Every landed heart day, typed, with the reason if it is invalid.
WITH zoned AS (
    SELECT *, json_extract(entry, '$.value.heartRateZones[*]') AS zones
    FROM {{fitness_entries}}
    WHERE feed = 'activities/heart'
), fields AS (
    SELECT *, entry ->> 'dateTime' AS day_text,
           list_filter(zones, lambda z: (z ->> 'name') = 'Fat Burn')[-1] -> 'minutes' AS low,
           list_filter(zones, lambda z: (z ->> 'name') = 'Cardio')[-1] -> 'minutes' AS middle,
           list_filter(zones, lambda z: (z ->> 'name') = 'Peak')[-1] -> 'minutes' AS high,
           entry -> '$.value.restingHeartRate' AS resting
    FROM zoned
)
SELECT response_id, entry_pos, owner_id, batch, feed,
       {{day_value day_text}} AS date,
       {{number_value low}} AS fat_burn,
       {{number_value middle}} AS cardio,
       {{number_value high}} AS peak,
       {{number_value resting}} AS resting_heart_rate,
       CASE WHEN date IS NULL THEN 'bad_date'
            WHEN {{is_bad_number low}} OR {{is_bad_number middle}} OR {{is_bad_number high}}
                 OR {{is_bad_number resting}}
            THEN 'bad_number' END AS reason
FROM fields
