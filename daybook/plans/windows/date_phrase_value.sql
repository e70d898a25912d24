-- A trimmed, lower-case phrase as a date, counted from the column as_of, or null.
CASE WHEN $1 = 'today' THEN as_of
     WHEN regexp_full_match($1, '\d{1,4} weeks? ago')
     THEN as_of - 7 * TRY_CAST(split_part($1, ' ', 1) AS INTEGER)
     ELSE {{day_value $1}} END
