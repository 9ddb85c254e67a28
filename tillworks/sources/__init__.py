"""Data sources and sinks: Parquet directories, a message topic and a database."""
