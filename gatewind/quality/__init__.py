"""Data quality checks for invalid, duplicate, missing or stale rows in each layer."""
