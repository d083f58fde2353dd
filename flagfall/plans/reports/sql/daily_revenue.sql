WITH ${current_models},
days AS (
    SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
           sum(trip_distance_miles) AS miles, coalesce(sum(COLUMNS('_amount')), 0)::DECIMAL(20, 2)
    FROM plausible
    GROUP BY pickup_date
)
SELECT *, (sum(total_amount) OVER month_so_far)::DECIMAL(20, 2) AS month_to_date_total
FROM days
WINDOW month_so_far AS (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date)
