WITH repeated AS (
    SELECT min(file_month) AS first_file_month, count(*) AS n,
           CASE
               WHEN count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                                    pulocationid, dolocationid, trip_distance, total_amount)) > 1
                   THEN 'different_keys'
               WHEN count(DISTINCT (${raw_columns})) > 1 THEN 'different_details'
               WHEN count(DISTINCT file_month) > 1 THEN 'copy_in_other_file'
               ELSE 'copy_in_same_file'
           END AS cause
    FROM yellow_trips
    GROUP BY ${trip_id_text}
    HAVING n > 1
)
SELECT first_file_month, cause, count(*) AS trip_ids, sum(n - 1)::BIGINT AS surplus_rows,
       max(n) AS largest_group
FROM repeated
GROUP BY ALL
