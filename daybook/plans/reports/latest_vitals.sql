SELECT owner_id, type, date, value
FROM {{vitals_mart}}
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY owner_id, type ORDER BY date DESC, value DESC) = 1
