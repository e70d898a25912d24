-- A figure with no decimals and commas between thousands; halves go to even, and a minus stays.
CASE WHEN $1 < 0 THEN '-' ELSE '' END
|| format('{:,}', CAST(printf('%.0f', CAST(abs($1) AS DOUBLE)) AS BIGINT))
