WITH ${current_models},
levels AS (
    SELECT *, sum(change) OVER (ORDER BY instant) AS under_way
    FROM (
        SELECT unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS change
        FROM plausible
    )
)
SELECT instant::DATE AS pickup_date, count(*) AS trips_started,
       max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
