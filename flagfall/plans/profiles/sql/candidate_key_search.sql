WITH keyed AS (${trip_surrogate_key}),
keys AS (SELECT * EXCLUDE (trip_id) FROM keyed),
key_groups AS (
    SELECT 'trip_id' AS candidate, count(*) AS n FROM keyed GROUP BY trip_id
    UNION ALL BY NAME
    SELECT 'natural_key' AS candidate, count(*) AS n, * FROM keys GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_vendorid' AS candidate, count(*) AS n,
           * EXCLUDE (vendorid) FROM keys GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_tpep_pickup_datetime' AS candidate, count(*) AS n,
           * EXCLUDE (tpep_pickup_datetime) FROM keys GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_tpep_dropoff_datetime' AS candidate, count(*) AS n,
           * EXCLUDE (tpep_dropoff_datetime) FROM keys GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_pulocationid' AS candidate, count(*) AS n,
           * EXCLUDE (pulocationid) FROM keys GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_dolocationid' AS candidate, count(*) AS n,
           * EXCLUDE (dolocationid) FROM keys GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_trip_distance' AS candidate, count(*) AS n,
           * EXCLUDE (trip_distance) FROM keys GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_total_amount' AS candidate, count(*) AS n,
           * EXCLUDE (total_amount) FROM keys GROUP BY ALL
)
SELECT candidate, count(n) AS distinct_keys, coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows,
       coalesce(max(n), 0) AS largest_group, duplicate_rows = 0 AS is_unique
FROM (
    SELECT unnest(['trip_id', 'natural_key']) AS candidate
    UNION ALL
    SELECT 'without_' || column_name FROM (DESCRIBE ${trip_surrogate_key})
    WHERE column_name <> 'trip_id'
)
LEFT JOIN key_groups USING (candidate)
GROUP BY candidate
