"""A taxi trip warehouse on Spark: models, checks, profiles, loads, reports and streams."""

__version__ = "0.1.0"
