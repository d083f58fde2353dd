-- The columns of each download, without file_month.
download_columns AS (
    SELECT source_table, table_position, column_name, column_position::INT AS column_position,
           coalesce(MAP {'INTEGER': 'int', 'VARCHAR': 'string',
                         'TIMESTAMP': 'timestamp_ntz'}[column_type], lower(column_type))
               AS data_type
    FROM (
        SELECT 'yellow_trips' AS source_table, 1 AS table_position,
               row_number() OVER () AS column_position, *
        FROM (DESCRIBE yellow_trips)
        UNION ALL
        SELECT 'yellow_trips_prior', 2, row_number() OVER (), * FROM (DESCRIBE yellow_trips_prior)
        UNION ALL
        SELECT 'yellow_trips_legacy', 3, row_number() OVER (), * FROM (DESCRIBE yellow_trips_legacy)
    )
    WHERE column_name <> 'file_month'
)
