"""Data profiling of the raw trips, before any cleaning."""
