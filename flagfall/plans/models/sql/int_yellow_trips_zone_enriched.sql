WITH ${current_models}
SELECT * EXCLUDE (trip_duration_minutes, average_speed_mph, tip_percentage, file_month, raw)
FROM fact
