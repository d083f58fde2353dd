"""Reports on the marts. Inputs are the fact and dimension DataFrames, materialized or not.

Each report aggregates trips first. The input size of rankings and running totals is therefore
bounded by the number of zones and time periods, regardless of skew in trips per zone.
"""
