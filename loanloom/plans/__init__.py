"""Batch jobs over the lender's tables.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
tables also take an output directory, which defaults to the shared working directory.
Modules ending in ``_sql`` contain equivalent DuckDB queries that the tests use as reference
implementations.
"""
