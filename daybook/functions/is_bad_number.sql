-- Whether a JSON value is there but is not a well-formed number.
json_extract_string($1, '$') IS NOT NULL AND {{number_value $1}} IS NULL
