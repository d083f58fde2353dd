WITH ${current_models},
verdicts AS (
    SELECT file_month, vendor_id, trip_id, unnest([
        ('not_null', 'vendor_id', vendor_id IS NULL),
        ('not_null', 'pickup_datetime', pickup_datetime IS NULL),
        ('not_null', 'dropoff_datetime', dropoff_datetime IS NULL),
        ('not_null', 'pickup_location_id', pickup_location_id IS NULL),
        ('not_null', 'dropoff_location_id', dropoff_location_id IS NULL),
        ('relationships', 'pickup_location_id',
         pickup_location_id IS NOT NULL AND p.location_id IS NULL),
        ('relationships', 'dropoff_location_id',
         dropoff_location_id IS NOT NULL AND d.location_id IS NULL),
        ('plausible', '',
         year(pickup_datetime) < 2009 OR pickup_datetime >= dropoff_datetime OR total_amount < 0)
    ]) AS verdict
    FROM staged
    LEFT JOIN zones p ON p.location_id = pickup_location_id
    LEFT JOIN zones d ON d.location_id = dropoff_location_id
)
SELECT file_month, vendor_id, verdict[1] AS check_name, verdict[2] AS column_name,
       count(*) AS failures, min(trip_id) AS example_trip_id
FROM verdicts
WHERE verdict[3]
GROUP BY ALL
