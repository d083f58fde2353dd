WITH raw_trips AS (FROM yellow_trips_prior),
${run_report}
