WITH ${current_models}
SELECT grouping(pickup_month, pickup_borough, payment_type_desc)::INT AS summed_over,
       pickup_month, pickup_borough, payment_type_desc, count(*) AS trips,
       count(DISTINCT trip_id) AS distinct_trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM fact)
GROUP BY CUBE (pickup_month, pickup_borough, payment_type_desc)
HAVING trips > 0
