-- All 47 trip checks, with the parent that a foreign key check also reads. Follows the trip models.
-- The models' columns are fixed by their statements, so the three column checks pass.
${violations},
model_keys (relation, column_name, value) AS (
    SELECT 'stg_yellow_trips', 'trip_id', trip_id FROM staged
    UNION ALL SELECT 'int_yellow_trips', 'trip_id', trip_id FROM plausible
    UNION ALL
    SELECT unnest(['int_yellow_trips_zone_enriched', 'int_yellow_trips_derived_metrics',
                   'fct_yellow_trips']), 'trip_id', trip_id
    FROM fact
    UNION ALL
    SELECT unnest(['stg_taxi_zones', 'dim_taxi_zones']), 'location_id', location_id::VARCHAR
    FROM zones
),
-- Each model with its required columns, the key first, its rows and every column's filled rows.
models (relation, required, row_count, filled) AS (
    SELECT 'stg_yellow_trips', ['trip_id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime',
                                'pickup_location_id', 'dropoff_location_id'], n, to_json(counts)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM staged) counts
    UNION ALL
    SELECT 'int_yellow_trips', ['trip_id', 'pickup_datetime', 'dropoff_datetime'],
           n, to_json(counts)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM plausible) counts
    UNION ALL
    SELECT unnest(['int_yellow_trips_zone_enriched', 'int_yellow_trips_derived_metrics',
                   'fct_yellow_trips']),
           unnest([
               ['trip_id', 'pickup_borough', 'dropoff_borough',
                'pickup_zone_name', 'dropoff_zone_name'],
               ['trip_id', 'trip_duration_minutes', 'average_speed_mph'],
               ['trip_id', 'pickup_location_id', 'dropoff_location_id']
           ]), n, to_json(counts)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact) counts
    UNION ALL
    SELECT unnest(['stg_taxi_zones', 'dim_taxi_zones']),
           unnest([['location_id', 'borough', 'zone_name', 'service_zone', 'is_known_zone'],
                   ['location_id']]), n, to_json(counts)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM zones) counts
),
failure_counts (relation, check_name, column_name, severity, parent, failures) AS (
    SELECT relation, 'unique', required[1], 'error', NULL,
           (SELECT count(*) FROM (
               SELECT 1 FROM model_keys k WHERE k.relation = m.relation
               GROUP BY value HAVING count(value) > 1))
    FROM models m
    UNION ALL
    SELECT relation, 'not_null', name, 'error', NULL, row_count - (filled ->> name)::BIGINT
    FROM (SELECT *, unnest(required) AS name FROM models)
    UNION ALL
    SELECT relation, 'accepted_values', column_name, severity, NULL, count(bad_value)
    FROM (VALUES ('stg_yellow_trips', 'vendor_id', 'warn'),
                 ('stg_taxi_zones', 'borough', 'error'),
                 ('stg_taxi_zones', 'service_zone', 'error'),
                 ('int_yellow_trips_zone_enriched', 'pickup_borough', 'error'),
                 ('int_yellow_trips_zone_enriched', 'dropoff_borough', 'error')
         ) checks (relation, column_name, severity)
    LEFT JOIN unlisted_values USING (relation, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT relation, 'relationships', column_name, 'error', parent, count(location_id)
    FROM (
        SELECT *, unnest(['pickup_location_id', 'dropoff_location_id']) AS column_name
        FROM (VALUES ('stg_yellow_trips', 'stg_taxi_zones'),
                     ('fct_yellow_trips', 'dim_taxi_zones')) checks (relation, parent)
    )
    LEFT JOIN orphans USING (relation, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT relation, 'plausible', '', severity, NULL, count(trip_id)
    FROM (VALUES ('stg_yellow_trips', 'warn'),
                 ('int_yellow_trips', 'error')) checks (relation, severity)
    LEFT JOIN impossible_trips USING (relation)
    GROUP BY ALL
    UNION ALL
    SELECT unnest(['raw_trips', 'fct_yellow_trips', 'dim_taxi_zones']),
           'columns', '', 'error', NULL, 0
),
check_results AS (SELECT *, ${check_status} AS status FROM failure_counts)
