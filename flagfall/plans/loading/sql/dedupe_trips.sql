WITH raw_trips AS (${surviving_rows}), ${trip_models}
SELECT * EXCLUDE (raw), raw.copies FROM staged
