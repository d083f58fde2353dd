WITH ${current_models},
rides AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           abs(total_amount) AS amount, count(*) FILTER (total_amount < 0) AS refunds,
           count(*) FILTER (total_amount > 0) AS charges
    FROM staged
    GROUP BY ALL
)
SELECT *, least(refunds, charges) AS matched_refunds,
       (amount * greatest(refunds - charges, 0))::DECIMAL(20, 2) AS unmatched_amount
FROM rides
WHERE refunds > 0
