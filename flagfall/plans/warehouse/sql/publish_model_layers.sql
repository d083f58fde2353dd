WITH raw_trips AS (
    SELECT *, 1 AS landed_in FROM yellow_trips_prior UNION ALL SELECT *, 2 FROM yellow_trips
),
${trip_models},
model_rows AS (
    SELECT 'stg_yellow_trips' AS name, raw.landed_in AS shown_from, total_amount FROM staged
    UNION ALL SELECT 'int_yellow_trips', raw.landed_in, total_amount FROM plausible
    UNION ALL SELECT 'int_yellow_trips_zone_enriched', raw.landed_in, total_amount FROM fact
    UNION ALL SELECT 'int_yellow_trips_derived_metrics', raw.landed_in, total_amount FROM fact
    UNION ALL SELECT 'fct_yellow_trips', if(raw.landed_in = 1, 1, 3), total_amount FROM fact
    UNION ALL SELECT unnest(['stg_taxi_zones', 'dim_taxi_zones']), 1, NULL FROM zones
),
phases(number, phase) AS (VALUES (1, 'built'), (2, 'landed'), (3, 'rebuilt')),
models(layer, relation) AS (
    VALUES ('staging', 'stg_yellow_trips'), ('staging', 'stg_taxi_zones'),
           ('intermediate', 'int_yellow_trips'), ('intermediate', 'int_yellow_trips_zone_enriched'),
           ('intermediate', 'int_yellow_trips_derived_metrics'),
           ('marts', 'fct_yellow_trips'), ('marts', 'dim_taxi_zones')
)
SELECT phase, layer, relation, count(name) AS row_count,
       if(relation LIKE '%trips%', coalesce(sum(total_amount), 0), NULL)::DECIMAL(20, 2) AS revenue
FROM (FROM phases, models) LEFT JOIN model_rows ON name = relation AND shown_from <= number
GROUP BY phase, layer, relation
