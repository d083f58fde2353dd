SELECT *, ${trip_id_text} AS trip_id
FROM (
    SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                    dolocationid, trip_distance, total_amount
    FROM (FROM yellow_trips UNION ALL BY NAME FROM trip_redeliveries)
)
