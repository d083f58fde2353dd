WITH deliveries AS (
    FROM (SELECT *, 0 AS feed FROM trip_redeliveries UNION ALL SELECT *, 1 FROM trip_corrections)
    QUALIFY row_number() OVER (
        PARTITION BY ${trip_id_text} ORDER BY received_at DESC, delivery_id DESC, feed DESC) = 1
),
raw_trips AS ((${surviving_rows}) UNION ALL BY NAME FROM deliveries),
${trip_models},
merged AS (
    FROM fact QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY raw.feed NULLS LAST) = 1
)
SELECT trip_id, total_amount, first(trip_id) OVER ride AS kept_trip_id,
       first(total_amount) OVER ride AS kept_total,
       first(raw.delivery_id) OVER ride AS kept_delivery_id
FROM merged
WINDOW ride AS (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
                 dropoff_location_id, trip_distance_miles
    ORDER BY raw.received_at DESC NULLS LAST, raw.delivery_id DESC, raw.feed DESC,
             total_amount DESC, trip_id)
QUALIFY row_number() OVER ride > 1
