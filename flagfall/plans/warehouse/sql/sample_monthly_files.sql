SELECT source_table, file_month, ${trip_id_text} AS trip_id, vendorid, tpep_pickup_datetime,
       tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, total_amount
FROM (
    (SELECT 'yellow_trips' AS source_table, * FROM yellow_trips QUALIFY ${is_in_sample})
    UNION ALL BY NAME
    (SELECT 'yellow_trips_legacy' AS source_table, * FROM yellow_trips_legacy
     QUALIFY ${is_in_sample})
)
