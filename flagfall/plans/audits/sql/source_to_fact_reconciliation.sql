WITH ${current_models}
SELECT file_month,
       coalesce(nullif(split_part(${rejection_reasons}, ',', 1), ''), 'kept') AS outcome,
       count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
       100 * trips / sum(trips) OVER (PARTITION BY file_month) AS pct_of_file
FROM staged
GROUP BY file_month, outcome
