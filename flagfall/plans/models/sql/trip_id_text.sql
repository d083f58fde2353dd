md5(replace(concat_ws('|', vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                      pulocationid, dolocationid, trip_distance, total_amount), 'nan', 'NaN'))
