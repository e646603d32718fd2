"""Data sources: Parquet tables, Kafka and file-based message logs."""
