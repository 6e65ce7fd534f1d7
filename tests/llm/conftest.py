import pytest
from pyspark.sql import functions as F

from loanloom.operators.frames import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory for multi-partition document DataFrames with conflicting column names."""

    def build_corpus(rows, schema="doc_id bigint, text string"):
        conflicting_columns = {
            name: F.lit(None).cast("string") for name in CONFLICTING_COLUMN_NAMES
        }
        return (
            create_local_dataframe(spark, rows, schema)
            .coalesce(3)
            .withColumns(conflicting_columns)
        )

    return build_corpus
