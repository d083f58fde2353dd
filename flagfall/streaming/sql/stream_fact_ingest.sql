${fct_yellow_trips}
