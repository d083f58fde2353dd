WITH ${current_models},
bills AS (
    SELECT vendor_id, total_amount,
           [UNPACK(COLUMNS(lambda name: name LIKE '%amount' AND name <> 'total_amount'))] AS charges
    FROM staged WHERE total_amount IS NOT NULL
)
SELECT vendor_id, (total_amount - coalesce(list_sum(charges), 0))::DECIMAL(20, 2) AS gap,
       count(*) AS trips, count(*) FILTER (list_count(charges) < 9) AS trips_with_null_charge,
       (gap * trips)::DECIMAL(20, 2) AS gap_total
FROM bills
GROUP BY vendor_id, gap
