"""Readers and writers for monthly Parquet files, CSV lookups, stored tables and scratch space."""
