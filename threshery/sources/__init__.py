"""Readers and writers for input datasets, CSV files and Parquet tables."""
