"""Retail sales analytics on Spark: from raw CSV files to a warehouse, star schema and reports."""

__version__ = "0.1.0"
