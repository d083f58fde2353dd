WITH raw_trips AS (${latest_deliveries}), ${trip_models}
SELECT * EXCLUDE (file_month, raw), raw.delivery_id, raw.received_at FROM staged
