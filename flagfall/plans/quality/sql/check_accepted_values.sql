WITH ${current_models}, ${violations}
FROM unlisted_values
