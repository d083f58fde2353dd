WITH raw_trips AS (
    SELECT *, 1 AS step FROM yellow_trips_prior
    UNION ALL BY NAME
    SELECT *, if(file_month = max(file_month) OVER (), 3, 2) AS step FROM yellow_trips
    UNION ALL BY NAME
    SELECT 3 AS step, * REPLACE (
        if(isnan(passenger_count), NULL, round_even(passenger_count, 0)) AS passenger_count,
        if(isnan(ratecodeid), NULL, round_even(ratecodeid, 0)) AS ratecodeid)
    FROM yellow_trips_legacy
    UNION ALL BY NAME SELECT *, 4 AS step FROM (${latest_deliveries})
),
${trip_models},
phases(number, phase) AS (VALUES (1, 'build'), (2, 'load'), (3, 'stream'), (4, 'merge'), (5, 'zones')),
held AS (
    FROM fact JOIN phases ON raw.step <= number
    QUALIFY raw.step = 4 OR max(raw.step) OVER (PARTITION BY number, trip_id) < 4
)
SELECT phase, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       if(number = 5, merged.borough, held.pickup_borough) AS pickup_borough, count(*) AS trips,
       sum(coalesce(passenger_count, 0))::BIGINT AS passengers,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM held LEFT JOIN (${merge_zone_lookup}) merged ON merged.location_id = pickup_location_id
GROUP BY 1, 2, 3
