WITH ${download_columns},
first_appearances AS (
    SELECT column_name, min((table_position, column_position)) AS place
    FROM download_columns GROUP BY ALL
),
sources AS (
    SELECT source_table AS relation, list(column_name ORDER BY column_position) AS names
    FROM download_columns GROUP BY ALL
    UNION ALL
    SELECT 'all_files', list(column_name ORDER BY place) FROM first_appearances
)
SELECT relation,
       array_to_string([n FOR n IN expected IF n NOT IN names], ', ') AS missing_columns,
       array_to_string([n FOR n IN names IF n NOT IN expected], ', ') AS extra_columns
FROM (SELECT *, ${raw_column_names} AS expected FROM sources)
WHERE list_sort(names) <> list_sort(expected)
