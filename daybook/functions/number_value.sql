-- A JSON value as a number, or null if it is not well-formed.
CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR regexp_full_match(json_extract_string($1, '$'), '-?\d+(\.\d+)?')
     THEN TRY_CAST(json_extract_string($1, '$') AS DOUBLE) END
