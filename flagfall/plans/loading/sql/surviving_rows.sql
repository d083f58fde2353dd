SELECT *, count(*) OVER (PARTITION BY ${trip_id_text}) AS copies
FROM yellow_trips
QUALIFY row_number() OVER (PARTITION BY ${trip_id_text} ORDER BY file_month, ${raw_columns}) = 1
