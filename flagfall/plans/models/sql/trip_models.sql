-- The models as common table expressions over `raw_trips`. `staged`, `plausible` and `fact` also
-- carry file_month, and `raw`, the whole source row.
in_cents AS (
    SELECT ${trip_id_text} AS trip_id, raw_trips AS raw,
           if(isnan(COLUMNS('amount|extra|tax|surcharge|fee')), NULL,
              round(COLUMNS('amount|extra|tax|surcharge|fee') * 100) / 100)::DECIMAL(10, 2)
    FROM raw_trips
),
staged AS (
    SELECT trip_id,
           raw.vendorid::INT AS vendor_id,
           raw.ratecodeid::INT AS rate_code_id,
           raw.payment_type::INT AS payment_type_id,
           raw.pulocationid AS pickup_location_id,
           raw.dolocationid AS dropoff_location_id,
           raw.tpep_pickup_datetime AS pickup_datetime,
           raw.tpep_dropoff_datetime AS dropoff_datetime,
           raw.passenger_count::INT AS passenger_count,
           raw.trip_distance AS trip_distance_miles,
           MAP {'Y': true, 'N': false}[raw.store_and_fwd_flag] AS is_store_and_forward,
           fare_amount,
           extra AS extra_amount,
           mta_tax AS mta_tax_amount,
           tip_amount,
           tolls_amount,
           improvement_surcharge AS improvement_surcharge_amount,
           congestion_surcharge AS congestion_surcharge_amount,
           airport_fee AS airport_fee_amount,
           cbd_congestion_fee AS cbd_congestion_fee_amount,
           total_amount,
           -- The data dictionary's labels for payment and tariff codes.
           coalesce(MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute',
                         6: 'Voided trip'}[payment_type_id], 'Unknown') AS payment_type_desc,
           coalesce(MAP {1: 'Standard rate', 2: 'JFK', 3: 'Newark', 4: 'Nassau or Westchester',
                         5: 'Negotiated fare', 6: 'Group ride'}[rate_code_id], 'Unknown')
               AS rate_code_desc,
           raw.file_month,
           raw
    FROM in_cents
),
zones AS (
    SELECT locationid AS location_id,
           if(borough = 'N/A', 'Unknown', borough) AS borough,
           if(zonename = 'N/A', 'Unknown', zonename) AS zone_name,
           if(service_zone = 'N/A', 'Unknown', service_zone) AS service_zone,
           locationid NOT IN (264, 265) AS is_known_zone
    FROM taxi_zones
),
plausible AS (
    FROM staged
    WHERE pickup_datetime >= TIMESTAMP '2009-01-01' AND pickup_datetime < dropoff_datetime
      AND trip_distance_miles > 0 AND total_amount >= 0
),
fact AS (
    SELECT t.* EXCLUDE (seconds, file_month, raw),
           p.borough AS pickup_borough, p.zone_name AS pickup_zone_name,
           p.service_zone AS pickup_service_zone, p.is_known_zone AS pickup_is_known_zone,
           d.borough AS dropoff_borough, d.zone_name AS dropoff_zone_name,
           d.service_zone AS dropoff_service_zone, d.is_known_zone AS dropoff_is_known_zone,
           seconds / 60 AS trip_duration_minutes,
           if(seconds = 0, 'Infinity'::DOUBLE, trip_distance_miles / (seconds / 3600))
               AS average_speed_mph,
           if(fare_amount > 0, round(tip_amount::DOUBLE / fare_amount::DOUBLE * 100 * 100) / 100,
              NULL) AS tip_percentage,
           file_month,
           raw
    FROM (
        SELECT *, epoch(date_trunc('second', dropoff_datetime))
                  - epoch(date_trunc('second', pickup_datetime)) AS seconds
        FROM plausible
    ) t
    LEFT JOIN zones p ON p.location_id = t.pickup_location_id
    LEFT JOIN zones d ON d.location_id = t.dropoff_location_id
)
