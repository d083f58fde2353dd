SELECT pulocationid, dolocationid, count(*) AS approx_trips,
       (sum(approx_trips) OVER ())::BIGINT AS total_trips
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY approx_trips * 500 >= total_trips
