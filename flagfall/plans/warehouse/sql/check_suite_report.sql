WITH ${current_models}, ${check_results}
SELECT * EXCLUDE (parent) FROM check_results
