"""The seven models that transform raw trips and zones into the trip fact and zone dimension."""
