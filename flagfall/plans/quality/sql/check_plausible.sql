WITH ${current_models}, ${violations}
FROM impossible_trips
