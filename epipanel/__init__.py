"""Epidemic panel data on Spark: builds dashboard tables from providers' cumulative counts."""

__version__ = "0.1.0"
