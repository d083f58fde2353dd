SELECT file_month, column_name, code
FROM (
    SELECT file_month,
           COLUMNS('vendorid|ratecodeid|payment_type|passenger_count|store_and_fwd_flag')::VARCHAR
    FROM yellow_trips
) UNPIVOT INCLUDE NULLS (code FOR column_name IN (
    vendorid, ratecodeid, payment_type, passenger_count, store_and_fwd_flag))
