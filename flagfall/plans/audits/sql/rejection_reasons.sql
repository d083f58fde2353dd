concat_ws(',',
    if(pickup_datetime IS NULL OR dropoff_datetime IS NULL
       OR total_amount IS NULL OR trip_distance_miles IS NULL, 'missing_value', NULL),
    if(dropoff_datetime <= pickup_datetime, 'reversed_times', NULL),
    if(total_amount < 0, 'negative_total', NULL),
    if(trip_distance_miles <= 0, 'no_distance', NULL),
    if(year(pickup_datetime) < 2009, 'before_2009', NULL))
