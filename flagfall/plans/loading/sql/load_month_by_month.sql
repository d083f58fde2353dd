WITH ${current_models}
SELECT file_month, source_rows, count(trip_id) AS fact_rows,
       count(*) FILTER (pickup_datetime < file_month) AS late_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT file_month, count(*) AS source_rows FROM yellow_trips GROUP BY ALL)
LEFT JOIN plausible USING (file_month)
GROUP BY file_month, source_rows
