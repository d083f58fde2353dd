"""Generic DataFrame operators, independent of the taxi domain.

Each operator assumes that keys may be heavily skewed and documents how it handles the skew.
"""
