WITH raw_trips AS (
    SELECT * REPLACE (
        if(isnan(passenger_count), NULL, round_even(passenger_count, 0)) AS passenger_count,
        if(isnan(ratecodeid), NULL, round_even(ratecodeid, 0)) AS ratecodeid)
    FROM (${scan_union_by_name})
),
${trip_models}
SELECT * EXCLUDE (raw) FROM fact
