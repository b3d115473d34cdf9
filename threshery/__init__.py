"""Data cleaning and exploratory analysis for large tables with PySpark."""

__version__ = "0.1.0"
