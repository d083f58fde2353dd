-- Every current trip once per kind of dirt, with `hit` true if it has that kind.
FROM (
    SELECT *, ${is_in_sample} AS is_sampled,
           tpep_dropoff_datetime <= tpep_pickup_datetime AS reversed_times,
           total_amount < 0 AS negative_total,
           trip_distance = 0 AS zero_distance,
           year(tpep_pickup_datetime) < 2009 AS before_2009,
           tpep_pickup_datetime >= TIMESTAMP '2026-06-01' AS post_coverage,
           vendorid NOT IN (1, 2, 6, 7) AS unlisted_vendor
    FROM yellow_trips
) UNPIVOT INCLUDE NULLS (hit FOR trait IN (
    reversed_times, negative_total, zero_distance, before_2009, post_coverage, unlisted_vendor))
