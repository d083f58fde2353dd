WITH ${current_models},
leaving AS (
    SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start,
           count(*) AS n
    FROM plausible GROUP BY ALL
),
arriving AS (
    SELECT dropoff_location_id AS location_id, date_trunc('hour', dropoff_datetime) AS hour_start,
           count(*) AS n
    FROM plausible GROUP BY ALL
)
SELECT location_id, hour_start, coalesce(leaving.n, 0) AS departures,
       coalesce(arriving.n, 0) AS arrivals, arrivals - departures AS net_flow,
       (sum(net_flow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS day_balance
FROM leaving FULL JOIN arriving USING (location_id, hour_start)
WHERE location_id IS NOT NULL
