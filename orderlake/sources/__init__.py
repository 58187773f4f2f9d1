"""Data sources and sinks: Parquet tables, landing files, databases and models."""
