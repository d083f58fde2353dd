WITH ${current_models},
series AS (
    SELECT location_id, pickup_date, count(trip_id) AS pickups,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT location_id, ${each_covered_date} AS pickup_date FROM zones)
    LEFT JOIN plausible ON pickup_location_id = location_id AND pickup_datetime::DATE = pickup_date
    GROUP BY ALL
)
SELECT *,
       if(pickup_date >= DATE '2026-01-07', avg(pickups) OVER (days ROWS 6 PRECEDING), NULL)
           AS mean_7_days,
       pickups - lag(pickups, 7) OVER days AS change_on_week
FROM series
WINDOW days AS (PARTITION BY location_id ORDER BY pickup_date)
