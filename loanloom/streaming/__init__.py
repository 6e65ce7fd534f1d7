"""Streaming jobs that incrementally update stored tables as new Parquet files arrive.

Each job processes all available files and returns the resulting table. Rerun it with the same
output folder to resume from where it stopped, or pass ``poll_seconds`` to run it continuously.
Late-arriving rows are always accepted, so no watermarks are used.
"""
