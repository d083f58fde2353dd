SELECT ${trip_id_text} AS trip_id, count(*) AS n_records
FROM yellow_trips
GROUP BY ALL
HAVING n_records > 1
