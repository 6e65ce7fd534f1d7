"""Data sources and sinks: Parquet tables, CSV exports, file deliveries and output folders."""
