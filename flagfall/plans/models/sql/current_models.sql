-- The models over the current download.
raw_trips AS (FROM yellow_trips),
${trip_models}
