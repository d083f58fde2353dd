-- The report of a build from `raw_trips`: the end of a WITH clause, and its query.
${trip_models}, ${check_results},
trip_chain (names) AS (
    SELECT ['raw_trips', 'stg_yellow_trips', 'int_yellow_trips', 'int_yellow_trips_zone_enriched',
            'int_yellow_trips_derived_metrics', 'fct_yellow_trips']
),
lineage (model, ancestors) AS (
    SELECT names[step], names[:step - 1] || if(step >= 4, ['stg_taxi_zones'], [])
    FROM (SELECT names, unnest(range(2, 7)) AS step FROM trip_chain)
    UNION ALL SELECT 'dim_taxi_zones', ['stg_taxi_zones']
),
skipped AS (
    SELECT model FROM lineage
    SEMI JOIN check_results
        ON status = 'fail' AND relation IN ancestors AND coalesce(parent, relation) IN ancestors
),
entries AS (
    SELECT relation, 'build' AS item, '' AS column_name, 'built' AS status, row_count,
           relation IN (FROM skipped) AS is_skipped
    FROM models
    UNION ALL
    SELECT relation, check_name, column_name, status, failures,
           relation IN (FROM skipped) OR coalesce(parent, relation) IN (FROM skipped)
    FROM check_results
)
SELECT relation, item, column_name, if(is_skipped, 'skipped', status) AS status,
       if(is_skipped, NULL, row_count) AS row_count
FROM entries
