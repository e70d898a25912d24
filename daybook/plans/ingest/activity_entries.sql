-- Every landed activity, typed, with the reason if it is invalid.
WITH fields AS (
    SELECT *, entry ->> 'start_date' AS start_text, entry ->> 'start_date_local' AS local_text,
           regexp_extract(start_text, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes']) AS zone
    FROM {{fitness_entries}}
    WHERE feed = 'activities'
), typed AS (
    SELECT response_id, entry_pos, owner_id, batch, feed, entry,
           {{whole_value entry -> 'id'}} AS id,
           CAST({{local_time_value local_text}} AS DATE) AS date,
           {{local_time_value start_text}} - to_minutes(coalesce(
               TRY_CAST(zone.sign || zone.hours AS INTEGER) * 60
               + TRY_CAST(zone.sign || zone.minutes AS INTEGER), 0)) AS start_date,
           entry ->> 'name' AS name,
           entry ->> 'type' AS type,
           {{number_value entry -> 'distance'}} AS distance,
           {{whole_value entry -> 'moving_time'}} AS moving_time,
           {{whole_value entry -> 'elapsed_time'}} AS elapsed_time,
           {{number_value entry -> 'total_elevation_gain'}} AS total_elevation_gain,
           {{number_value entry -> 'elev_high'}} AS elev_high,
           {{number_value entry -> 'elev_low'}} AS elev_low,
           {{number_value entry -> 'average_speed'}} AS average_speed,
           {{number_value entry -> 'max_speed'}} AS max_speed
    FROM fields
)
SELECT * EXCLUDE (entry) REPLACE (timezone('UTC', start_date) AS start_date),
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN date IS NULL OR start_date IS NULL THEN 'bad_date'
            WHEN moving_time IS NULL OR elapsed_time IS NULL
                 OR {{is_bad_number entry -> 'distance'}}
                 OR {{is_bad_number entry -> 'total_elevation_gain'}}
                 OR {{is_bad_number entry -> 'elev_high'}}
                 OR {{is_bad_number entry -> 'elev_low'}}
                 OR {{is_bad_number entry -> 'average_speed'}}
                 OR {{is_bad_number entry -> 'max_speed'}}
            THEN 'bad_number' END AS reason
FROM typed
