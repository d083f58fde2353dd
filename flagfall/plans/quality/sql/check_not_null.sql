WITH ${current_models}
SELECT unnest(list_filter([
           if(trip_id IS NULL, 'trip_id', NULL),
           if(vendor_id IS NULL, 'vendor_id', NULL),
           if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
           if(dropoff_datetime IS NULL, 'dropoff_datetime', NULL),
           if(pickup_location_id IS NULL, 'pickup_location_id', NULL),
           if(dropoff_location_id IS NULL, 'dropoff_location_id', NULL)
       ], lambda name: name IS NOT NULL)) AS column_name,
       trip_id, vendor_id, pickup_datetime, dropoff_datetime,
       pickup_location_id, dropoff_location_id
FROM staged
