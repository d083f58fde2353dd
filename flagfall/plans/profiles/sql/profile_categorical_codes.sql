-- Each coded column with its name in the report and its documented codes.
WITH dictionary (column_name, label, documented) AS (VALUES
    ('vendorid', 'vendor_id', [1, 2, 6, 7]::VARCHAR[]),
    ('ratecodeid', 'rate_code_id', generate_series(1, 6)::VARCHAR[]),
    ('payment_type', 'payment_type_id', generate_series(1, 6)::VARCHAR[]),
    ('passenger_count', 'passenger_count', generate_series(1, 9)::VARCHAR[]),
    ('store_and_fwd_flag', 'store_and_fwd', ['Y', 'N'])
),
counts AS (
    SELECT column_name, code AS value, count(*) AS trips FROM (${stacked_codes}) GROUP BY ALL
)
SELECT label AS column_name, ifnull(value, '<null>') AS code, trips,
       round(100 * trips / (SELECT count(*) FROM yellow_trips) * 100) / 100 AS pct_of_column,
       ifnull(value IN documented, false) AS is_documented
FROM counts JOIN dictionary USING (column_name)
