WITH ${current_models}
SELECT vendor_id, pickup_datetime::DATE AS pickup_date, count(*) AS records,
       count(*) FILTER (vendor_id IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
                        OR pickup_location_id IS NULL OR dropoff_location_id IS NULL) AS null_keys,
       count(*) FILTER (
           pickup_location_id IS NOT NULL AND p.location_id IS NULL
           OR dropoff_location_id IS NOT NULL AND d.location_id IS NULL) AS unlisted_locations,
       count(*) FILTER (trip_distance_miles <= 0) AS no_distance,
       count(*) FILTER (year(pickup_datetime) < 2009 OR pickup_datetime >= dropoff_datetime
                        OR total_amount < 0) AS impossible,
       impossible * 10 > records AS is_warning
FROM staged
LEFT JOIN zones p ON p.location_id = pickup_location_id
LEFT JOIN zones d ON d.location_id = dropoff_location_id
GROUP BY vendor_id, pickup_date
