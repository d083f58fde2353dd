SELECT * EXCLUDE (file_month), file_month
FROM (
    FROM yellow_trips
    UNION ALL BY NAME FROM yellow_trips_prior
    UNION ALL BY NAME FROM yellow_trips_legacy
)
