"""Taxi warehouse jobs, composed from the generic operators.

Each subpackage has modules that transform DataFrames or maintain stored tables, a `queries` module
that runs them on a dataset directory as `query(spark, data_dir)` and, where the results can be
expressed in SQL, a `sql` directory of reference queries for the tests.
"""
