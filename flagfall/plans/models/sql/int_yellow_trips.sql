WITH ${current_models}
SELECT * EXCLUDE (file_month, raw) FROM plausible
