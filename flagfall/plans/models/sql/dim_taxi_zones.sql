WITH ${current_models}
FROM zones
