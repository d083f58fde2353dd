WITH cells AS (
    SELECT file_month, unnest(${raw_column_names}) AS column_name,
           unnest([UNPACK(COLUMNS(* EXCLUDE (file_month))::VARCHAR)]) AS text
    FROM yellow_trips
),
typed AS (
    SELECT *, if(column_name = 'store_and_fwd_flag', NULL, try_cast(text AS DOUBLE)) AS number
    FROM cells
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(text) AS null_rows,
       count(DISTINCT number) + count(DISTINCT text) FILTER (number IS NULL) AS distinct_values,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean_value
FROM typed
GROUP BY ALL
