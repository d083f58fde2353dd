WITH shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY file_month, column_name) AS share,
           min(file_month) OVER (PARTITION BY column_name, code) AS first_month
    FROM (SELECT *, count(*) AS n FROM (${stacked_codes}) GROUP BY ALL)
),
steps AS (
    SELECT file_month AS month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM yellow_trips)
    QUALIFY previous_month IS NOT NULL
),
compared AS (
    SELECT month, previous_month, column_name, code, first_month,
           coalesce(sum(share) FILTER (file_month = month), 0) AS now,
           coalesce(sum(share) FILTER (file_month = previous_month), 0) AS before
    FROM steps JOIN shares ON file_month IN (month, previous_month)
    GROUP BY ALL
)
SELECT month AS file_month, column_name, previous_month,
       count(*) FILTER (first_month = month) AS new_codes,
       count(*) FILTER (now = 0) AS vanished_codes,
       sum(abs(now - before)) / 2 AS share_shift
FROM compared
GROUP BY ALL
