WITH faults AS (
    SELECT *,
           CASE
               WHEN vendorid IS NULL OR pulocationid IS NULL OR dolocationid IS NULL
                    OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_key'
               WHEN pulocationid NOT IN (SELECT locationid FROM taxi_zones)
                    OR dolocationid NOT IN (SELECT locationid FROM taxi_zones)
                   THEN 'unlisted_location'
           END AS fault
    FROM yellow_trips
),
raw_trips AS (
    SELECT *, row_number() OVER (
        PARTITION BY ${trip_id_text}, fault ORDER BY file_month, ${raw_columns}) AS copy_no
    FROM faults
),
${trip_models}
SELECT file_month,
       CASE
           WHEN raw.fault IS NOT NULL THEN raw.fault
           WHEN raw.copy_no > 1 THEN 'duplicate'
           WHEN trip_id IN (SELECT trip_id FROM plausible) THEN 'published'
           ELSE 'implausible'
       END AS outcome,
       count(*) AS trips,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM staged
GROUP BY ALL
