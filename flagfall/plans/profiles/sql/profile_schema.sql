WITH ${download_columns},
expected AS (
    SELECT unnest(['yellow_trips', 'yellow_trips_prior', 'yellow_trips_legacy']) AS source_table,
           column_name, data_type AS expected_type
    FROM download_columns WHERE table_position = 1
)
SELECT source_table, column_name, column_position, data_type,
       CASE
           WHEN data_type IS NULL THEN 'missing'
           WHEN expected_type IS NULL THEN 'extra'
           WHEN data_type <> expected_type THEN 'retyped'
           ELSE 'same'
       END AS drift
FROM download_columns FULL JOIN expected USING (source_table, column_name)
