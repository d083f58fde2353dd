"""Data quality checks for the source and each model, and queries for the violating rows."""
