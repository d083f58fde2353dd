${int_yellow_trips_derived_metrics}
