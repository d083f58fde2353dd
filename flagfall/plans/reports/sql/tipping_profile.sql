WITH ${current_models}
SELECT pickup_borough, rate_code_desc, count(*) AS trips,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       sum(tip_amount)::DECIMAL(20, 2) AS tips, sum(fare_amount)::DECIMAL(20, 2) AS fares,
       avg(tip_percentage) AS mean_tip_percentage, median(tip_percentage) AS median_tip_percentage
FROM fact
WHERE payment_type_id = 1 AND tip_percentage IS NOT NULL
GROUP BY ALL
