"""Tillhouse: a retail sales warehouse on Spark, from raw CSV files to business views."""

__version__ = "0.1.0"
