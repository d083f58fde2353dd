SELECT vendorid, count(*) AS deliveries, max(hours) AS longest_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
       quantile_cont(hours, 0.99) AS p99_hours
FROM (
    SELECT DISTINCT ON (delivery_id)
           vendorid, date_diff('second', tpep_dropoff_datetime, received_at) / 3600 AS hours
    FROM trip_redeliveries
    WHERE tpep_dropoff_datetime IS NOT NULL
)
GROUP BY ALL
