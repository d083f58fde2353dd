WITH ${current_models}, ${violations}
FROM orphans
