WITH raw_trips AS (FROM yellow_trips UNION ALL BY NAME FROM trip_redeliveries),
${trip_models},
rides AS (
    SELECT vendor_id, pickup_datetime, list_sort(list(DISTINCT total_amount))[:-2] AS superseded
    FROM plausible
    GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
             trip_distance_miles
)
SELECT vendor_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS rides,
       sum(len(superseded))::BIGINT AS surplus_trips,
       sum(list_sum(superseded))::DECIMAL(20, 2) AS overstated_revenue
FROM rides
WHERE len(superseded) > 0
GROUP BY ALL
