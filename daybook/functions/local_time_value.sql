-- A text as the time on the local clock, or null if it is not well-formed.
CASE WHEN $1 NOT LIKE '0000%' AND regexp_full_match(
              $1,
              '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
     THEN TRY_CAST(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END
