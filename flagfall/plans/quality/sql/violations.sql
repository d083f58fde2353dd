-- The violations of the value, foreign key and plausibility checks. Follows the trip models.
coded_values (relation, column_name, kind, value) AS (
    SELECT 'stg_yellow_trips', 'vendor_id', 'vendor', vendor_id::VARCHAR FROM staged
    UNION ALL SELECT 'stg_taxi_zones', 'borough', 'borough', borough FROM zones
    UNION ALL SELECT 'stg_taxi_zones', 'service_zone', 'service', service_zone FROM zones
    UNION ALL
    SELECT 'int_yellow_trips_zone_enriched', unnest(['pickup_borough', 'dropoff_borough']),
           'borough', unnest([pickup_borough, dropoff_borough])
    FROM fact
),
unlisted_values AS (
    SELECT relation, column_name, value AS bad_value, count(*) AS n_records
    FROM coded_values
    -- The accepted vendors, boroughs and service zones.
    WHERE NOT list_contains(MAP {
        'vendor': ['1', '2', '6', '7'],
        'borough': ['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown'],
        'service': ['Yellow Zone', 'Boro Zone', 'Airports', 'EWR', 'Unknown']
    }[kind], value)
    GROUP BY ALL
),
orphans AS (
    SELECT relation, column_name, trip_id, location_id
    FROM (
        SELECT 'stg_yellow_trips' AS relation, trip_id, COLUMNS('_location_id') FROM staged
        UNION ALL SELECT 'fct_yellow_trips', trip_id, COLUMNS('_location_id') FROM fact
    ) UNPIVOT (location_id FOR column_name IN (pickup_location_id, dropoff_location_id))
    ANTI JOIN zones USING (location_id)
),
impossible_trips AS (
    SELECT relation, trip_id, pickup_datetime, dropoff_datetime, trip_distance_miles, total_amount
    FROM (
        SELECT 'stg_yellow_trips' AS relation, * FROM staged
        UNION ALL SELECT 'int_yellow_trips', * FROM plausible
    )
    WHERE year(pickup_datetime) < 2009 OR pickup_datetime >= dropoff_datetime OR total_amount < 0
       OR (relation = 'int_yellow_trips' AND trip_distance_miles <= 0)
)
