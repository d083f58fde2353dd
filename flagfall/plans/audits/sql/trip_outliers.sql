WITH ${current_models},
quartiles AS (
    SELECT pickup_location_id, dropoff_location_id, list(fare_amount ORDER BY fare_amount) AS fares,
           fares[ceil(len(fares) / 4)::BIGINT] AS q1, fares[ceil(3 * len(fares) / 4)::BIGINT] AS q3
    FROM fact
    WHERE fare_amount IS NOT NULL
    GROUP BY pickup_location_id, dropoff_location_id
    HAVING count(*) >= 20
)
SELECT trip_id, pickup_location_id, dropoff_location_id, trip_distance_miles, trip_duration_minutes,
       fare_amount, (q3 + 3 * (q3 - q1))::DECIMAL(20, 2) AS fare_limit,
       coalesce(fare_amount > fare_limit, false) AS is_overpriced,
       average_speed_mph > 100 AS is_too_fast
FROM fact LEFT JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE is_overpriced OR is_too_fast
