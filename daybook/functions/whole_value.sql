-- A JSON value as a whole number, or null if it is not well-formed.
CASE WHEN regexp_full_match(json_extract_string($1, '$'), '-?\d+')
     THEN TRY_CAST(json_extract_string($1, '$') AS BIGINT) END
