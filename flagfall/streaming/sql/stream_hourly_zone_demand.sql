WITH ${current_models}
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, pickup_borough,
       count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM fact
GROUP BY ALL
