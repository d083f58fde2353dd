WITH ${current_models}
SELECT trip_id, file_month, vendor_id, pickup_datetime, dropoff_datetime, trip_distance_miles,
       total_amount, ${rejection_reasons} AS reasons
FROM (FROM staged EXCEPT ALL FROM plausible)
