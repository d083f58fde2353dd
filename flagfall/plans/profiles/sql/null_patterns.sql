WITH patterns AS (
    SELECT vendorid, payment_type,
           [UNPACK(COLUMNS(* EXCLUDE (file_month))::VARCHAR)] AS record,
           list_where(${raw_column_names}, [value IS NULL FOR value IN record]) AS names
    FROM yellow_trips
)
SELECT vendorid, array_to_string(names, ',') AS null_columns, count(*) AS trips,
       count(*) FILTER (payment_type = 0) AS payment_zero_trips,
       100 * trips / sum(trips) OVER (PARTITION BY vendorid) AS pct_of_vendor,
       list_has_all(names, ['passenger_count', 'ratecodeid', 'store_and_fwd_flag',
                            'congestion_surcharge', 'airport_fee']) AS lacks_optional_block
FROM patterns
GROUP BY vendorid, names
