WITH ${current_models}
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue,
       quantile_cont(trip_distance_miles, 0.5) AS median_miles,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes
FROM fact
GROUP BY ALL
