"""Structured Streaming pipelines for cleaning and monitoring crop data."""
