SELECT trait, ${trip_id_text} AS trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       pulocationid, dolocationid, trip_distance, total_amount, file_month
FROM (${dirty_traits})
WHERE hit
QUALIFY row_number() OVER (
    PARTITION BY trait
    ORDER BY trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
             pulocationid, dolocationid, trip_distance, total_amount, file_month
) <= 100
