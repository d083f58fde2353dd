row_number() OVER (
    PARTITION BY file_month
    ORDER BY ${trip_id_text}, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
             pulocationid, dolocationid, trip_distance, total_amount
) <= 10000
