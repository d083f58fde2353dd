WITH ${current_models},
starts AS (
    SELECT location_id, borough, zone_name, count(trip_id) AS pickups,
           count(DISTINCT dropoff_location_id) AS destinations,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM zones LEFT JOIN plausible ON pickup_location_id = location_id
    GROUP BY ALL
)
SELECT location_id, borough, zone_name, pickups,
       (SELECT count(*) FROM plausible WHERE dropoff_location_id = location_id) AS dropoffs,
       destinations, revenue,
       (rank() OVER (PARTITION BY borough ORDER BY pickups DESC))::INT AS rank_in_borough
FROM starts
