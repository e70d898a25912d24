-- A stored measure, or null if it is NaN.
CASE WHEN NOT isnan($1) THEN $1 END
