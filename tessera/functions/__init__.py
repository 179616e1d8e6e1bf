"""Column functions and per-batch helpers used inside Spark tasks."""
