-- A text as money, or null if it is not well-formed.
CASE WHEN regexp_full_match($1, '-?\d{1,16}(\.\d{1,2})?') THEN TRY_CAST($1 AS DECIMAL(18, 2)) END
