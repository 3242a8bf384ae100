"""Source file readers and Parquet table storage."""
