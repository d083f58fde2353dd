WITH ${current_models}
SELECT pickup_borough, isodow(pickup_datetime)::INT AS weekday,
       hour(pickup_datetime)::INT AS hour_of_day, count(*) AS trips,
       count(*) FILTER (NOT is_believable) AS too_fast_trips,
       sum(trip_distance_miles) FILTER (is_believable)
           / sum(trip_duration_minutes) FILTER (is_believable) * 60 AS fleet_speed_mph,
       median(average_speed_mph) FILTER (is_believable) AS median_speed_mph
FROM (SELECT *, average_speed_mph <= 100 AS is_believable FROM fact)
GROUP BY ALL
