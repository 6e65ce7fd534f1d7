"""Relational feature engineering for credit risk on Spark.

Aggregates a parent table and its one-to-many history tables into one row of numeric features per
parent record.
"""

__version__ = "0.1.0"
