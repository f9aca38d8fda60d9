"""Data sources and sinks: delivered files, Parquet tables and databases."""
