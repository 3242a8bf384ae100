"""Table definitions and ETL pipelines for the flight and weather warehouse."""
