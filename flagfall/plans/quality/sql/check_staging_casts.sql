WITH sources AS (
    SELECT 'yellow_trips' AS source_table, * FROM yellow_trips
    UNION ALL BY NAME SELECT 'yellow_trips_legacy' AS source_table, * FROM yellow_trips_legacy
    UNION ALL BY NAME SELECT 'next_month_trips' AS source_table, * FROM next_month_trips
),
numbers AS (
    UNPIVOT (
        SELECT source_table, file_month,
               COLUMNS('amount|extra|tax|surcharge|fee|distance|vendor|ratecode|payment|count')::DOUBLE
        FROM sources
    ) ON COLUMNS(* EXCLUDE (source_table, file_month)) INTO NAME column_name VALUE value
),
judged AS (
    SELECT *, regexp_matches(column_name, 'vendor|ratecode|payment|passenger') AS is_code,
           CASE
               WHEN isnan(value) THEN 'nan'
               WHEN isinf(value) THEN 'infinite'
               WHEN column_name = 'trip_distance' THEN NULL
               WHEN is_code AND (value < -2147483648.5 OR value >= 2147483647.5) THEN 'too_large'
               WHEN is_code THEN if(value <> floor(value), 'rounded', NULL)
               WHEN abs(value) > 1e9 THEN 'too_large'
               WHEN abs(round(value * 100)) >= 1e10 THEN 'too_large'
               WHEN round(value * 100) / 100 <> value THEN 'rounded'
           END AS finding
    FROM numbers
)
SELECT source_table, file_month, column_name, finding, count(*) AS n_values,
       finding IN ('infinite', 'too_large') AND column_name <> 'trip_distance' AS stops_build
FROM judged WHERE finding IS NOT NULL GROUP BY ALL
