WITH ${current_models},
pauses AS (
    SELECT pickup_location_id, pickup_datetime, total_amount,
           pickup_datetime > lag(pickup_datetime) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM plausible
    WHERE pickup_location_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
),
spells AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM pauses
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM spells
GROUP BY pickup_location_id, spell
