SELECT file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       date_diff('month', pickup_month, file_month)::INT AS months_late, count(*) AS trips,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips
GROUP BY file_month, pickup_month
