WITH keys AS (SELECT DISTINCT * EXCLUDE (trip_id) FROM (${trip_surrogate_key}))
SELECT (SELECT count(*) FROM yellow_trips) AS total_rows,
       count(*) AS distinct_natural_keys,
       (SELECT count(*) FROM yellow_trips) - count(*) AS duplicate_rows,
       min(tpep_pickup_datetime) AS earliest_pickup,
       max(tpep_pickup_datetime) AS latest_pickup
FROM keys
