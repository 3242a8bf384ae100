"""Small extracts and usage examples that apply individual ETL operators to the warehouse inputs."""
