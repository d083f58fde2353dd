WITH raw_trips AS (FROM yellow_trips_prior QUALIFY ${is_in_sample}),
${run_report}
