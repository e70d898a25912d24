-- The list in each response of a known feed, or null if the body is unusable.
WITH bodies AS (
    SELECT response_id, owner_id, batch, feed,
           CASE WHEN json_valid(body)
                THEN json_extract(body, '$."' || replace(feed, '/', '-') || '"') END AS member
    FROM fitness_responses
    WHERE feed IN ('activities', 'activities/heart', 'sleep', 'activities/distance', 'body/weight',
                   'body/fat', 'body/bmi')
)
SELECT * EXCLUDE (member),
       CASE WHEN json_type(member) = 'ARRAY' THEN json_extract(member, '$[*]') END AS entries
FROM bodies
