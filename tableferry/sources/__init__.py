"""Data sources and sinks: Parquet directories and keyed table implementations."""
