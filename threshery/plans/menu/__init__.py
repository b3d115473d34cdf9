"""Menu nutrition labels: ingestion, profiling, outlier detection and recommendations."""
