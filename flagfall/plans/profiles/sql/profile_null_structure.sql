WITH filled AS (
    SELECT count(*) AS all_rows, count(ratecodeid) AS rate_code_id,
           count(COLUMNS('passenger_count|store_and_fwd_flag|congestion|airport_fee|payment_type'))
    FROM yellow_trips
),
gaps AS (
    SELECT name AS column_name, all_rows - value AS null_rows, all_rows
    FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (all_rows)))
)
SELECT column_name, null_rows, round(100 * null_rows / nullif(all_rows, 0) * 100) / 100 AS pct_null,
       EXISTS (
           FROM gaps other
           WHERE other.null_rows = nullif(gaps.null_rows, 0)
             AND other.column_name <> gaps.column_name
       ) AS shares_null_count
FROM gaps
