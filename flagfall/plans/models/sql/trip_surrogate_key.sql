SELECT ${trip_id_text} AS trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       pulocationid, dolocationid, trip_distance, total_amount
FROM yellow_trips
