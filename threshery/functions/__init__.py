"""Column expressions and small scalar helpers. Nothing in this package triggers a Spark job."""
