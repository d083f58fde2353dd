WITH ${current_models},
routes AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_borough,
           pickup_location_id, dropoff_location_id, pickup_zone_name, dropoff_zone_name,
           count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM fact
    WHERE pickup_is_known_zone AND dropoff_is_known_zone
    GROUP BY ALL
)
SELECT pickup_month, pickup_borough,
       (row_number() OVER (rivals ORDER BY revenue DESC, pickup_location_id, dropoff_location_id))
           ::INT AS route_rank,
       * EXCLUDE (pickup_month, pickup_borough),
       (sum(revenue) OVER rivals)::DECIMAL(20, 2) AS borough_revenue
FROM routes
WINDOW rivals AS (PARTITION BY pickup_month, pickup_borough)
QUALIFY route_rank <= 10
