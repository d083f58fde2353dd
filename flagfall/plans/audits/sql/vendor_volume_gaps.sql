WITH grid AS (
    SELECT vendorid, ${each_covered_date} AS pickup_date
    FROM (SELECT DISTINCT vendorid FROM yellow_trips WHERE vendorid IS NOT NULL)
),
series AS (
    SELECT g.vendorid, pickup_date, count(t.vendorid) AS records
    FROM grid g
    LEFT JOIN yellow_trips t ON t.vendorid = g.vendorid AND tpep_pickup_datetime::DATE = pickup_date
    GROUP BY ALL
),
judged AS (
    SELECT *, if(pickup_date > DATE '2026-01-07', median(records) OVER week, NULL)::BIGINT
                  AS usual_records
    FROM series
    WINDOW week AS (
        PARTITION BY vendorid ORDER BY pickup_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
              WHEN coalesce(usual_records, 0) = 0 THEN 'unknown'
              WHEN records = 0 THEN 'silent'
              WHEN records < usual_records / 2 THEN 'low'
              WHEN records > usual_records * 2 THEN 'high'
              ELSE 'normal'
          END AS status
FROM judged
