WITH files AS (
    SELECT 'yellow_trips' AS source_table, unnest([1, 2]) AS run_no, * FROM yellow_trips
    UNION ALL BY NAME SELECT 'yellow_trips' AS source_table, 2 AS run_no, * FROM trip_redeliveries
    UNION ALL BY NAME
    SELECT 'yellow_trips_legacy' AS source_table, 2 AS run_no, * FROM yellow_trips_legacy
),
raw_trips AS (
    FROM files
    QUALIFY row_number() OVER (
        PARTITION BY run_no, source_table, file_month
        ORDER BY ${trip_id_text}, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                 pulocationid, dolocationid, trip_distance, total_amount) <= 10000
),
${trip_models},
sampled AS (
    SELECT raw.run_no, raw.source_table, file_month, count(*) AS sample_rows,
           max(trip_id) AS last_trip_id
    FROM staged GROUP BY ALL
),
built AS (
    SELECT raw.run_no, raw.source_table, file_month, count(*) AS trips, sum(total_amount) AS total
    FROM fact GROUP BY ALL
)
SELECT sampled.*, coalesce(trips, 0) AS fact_rows, coalesce(total, 0)::DECIMAL(20, 2) AS revenue
FROM sampled LEFT JOIN built USING (run_no, source_table, file_month)
