-- A text as a day, or null if it is not well-formed.
CASE WHEN regexp_full_match($1, '\d{4}-\d{2}-\d{2}') AND $1 NOT LIKE '0000%'
     THEN TRY_CAST($1 AS DATE) END
