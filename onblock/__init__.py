"""Airline on-time performance analytics on Spark, from raw CSV exports to live monitoring."""

__version__ = "0.1.0"
