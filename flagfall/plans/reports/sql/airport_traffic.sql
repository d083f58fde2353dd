WITH ${current_models},
ends AS (
    SELECT pickup_location_id AS airport_location_id, 'from' AS direction,
           dropoff_borough AS other_borough, *
    FROM fact WHERE pickup_service_zone IN ('Airports', 'EWR')
    UNION ALL
    SELECT dropoff_location_id, 'to', pickup_borough, *
    FROM fact WHERE dropoff_service_zone IN ('Airports', 'EWR')
)
SELECT airport_location_id, direction, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       other_borough, count(*) AS trips, count(*) - count(airport_fee_amount) AS unknown_fee_trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(airport_fee_amount), 0)::DECIMAL(20, 2) AS airport_fees
FROM ends
GROUP BY ALL
