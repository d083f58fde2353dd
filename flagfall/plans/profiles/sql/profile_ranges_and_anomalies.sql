WITH trips AS (
    SELECT fare_amount AS fare, trip_distance AS distance,
           (floor(epoch(tpep_dropoff_datetime) / 60) - floor(epoch(tpep_pickup_datetime) / 60))
               ::BIGINT AS minutes,
           tpep_pickup_datetime >= tpep_dropoff_datetime AS is_reversed,
           total_amount < 0 AS is_negative,
           year(tpep_pickup_datetime) < 2009 AS is_early,
           tpep_pickup_datetime >= TIMESTAMP '2026-06-01' AS is_late
    FROM yellow_trips
)
SELECT min(fare) AS min_fare, max(fare) AS max_fare, quantile_cont(fare, 0.5) AS median_fare,
       min(distance) AS min_distance, max(distance) AS max_distance,
       quantile_cont(distance, 0.5) AS median_distance,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes,
       count(*) FILTER (is_reversed) AS reversed_timestamps,
       count(*) FILTER (is_negative) AS negative_totals,
       count(*) FILTER (distance = 0) AS zero_distance,
       count(*) FILTER (is_early) AS pre_2009_pickups,
       count(*) FILTER (is_late) AS post_coverage_pickups,
       count(*) FILTER (is_reversed AND is_negative) AS reversed_and_negative,
       count(*) FILTER (is_reversed OR is_negative OR is_early) AS total_implausible
FROM trips
