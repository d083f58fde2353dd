WITH judged AS (
    SELECT *, NULL::DOUBLE AS improvement_surcharge,
           len([v FOR v IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
                            congestion_surcharge, airport_fee, cbd_congestion_fee]
                IF NOT isnan(v) AND round(least(abs(v), 1e9) * 100) >= 1e10])
           + len([v FOR v IN [vendorid, ratecodeid, payment_type, passenger_count]
                  IF v NOT BETWEEN -2147483648 AND 2147483647]) > 0 AS is_fatal
    FROM next_month_trips
),
raw_trips AS (FROM judged WHERE NOT is_fatal),
${trip_models}
SELECT file_month, source_rows, count(trip_id) AS fact_rows,
       count(*) FILTER (pickup_datetime < file_month) AS late_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue, set_aside_rows
FROM (
    SELECT file_month, count(*) AS source_rows, count(*) FILTER (is_fatal) AS set_aside_rows
    FROM judged GROUP BY ALL
)
LEFT JOIN plausible USING (file_month)
GROUP BY file_month, source_rows, set_aside_rows
