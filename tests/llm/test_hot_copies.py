"""Data skew tests: a text duplicated in a third of all rows must be spread across tasks."""

import pytest
from pyspark.sql import functions as F

from loanloom.jobs import default_settings
from loanloom.llm import chunk_dedup
from loanloom.llm.documents import select_keyed_contents, with_collected_parts
from loanloom.llm.repeats import with_origin_salt
from tests.support import SHUFFLE_JOIN_SETTINGS, largest_task_share, rows

N_ROWS, N_TASKS = 24_000, 16

# Lower the AQE thresholds so that a few thousand rows count as a skewed partition.
SMALL_PARTITION_SETTINGS = {
    **SHUFFLE_JOIN_SETTINGS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def docs(spark):
    """Return documents where a third of the rows have the same text."""
    ids_df = spark.range(N_ROWS, numPartitions=N_TASKS)
    return ids_df.selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'a copy', string(id)) AS text"
    )


def test_salting_colocates_only_partial_counts_of_hot_key(spark):
    rows_per_task = N_ROWS // N_TASKS
    copies_expr = f"IF(id % {rows_per_task} = 0, {rows_per_task}, 0) AS copies"
    occurrences = with_origin_salt(
        spark.range(N_ROWS, numPartitions=N_TASKS).selectExpr(copies_expr)
    )
    counts_by_salt = rows(
        occurrences.groupBy("origin").agg(F.count("*"), F.sum("copies"))
    )
    assert counts_by_salt == [
        *((task, rows_per_task - 1, 0) for task in range(N_TASKS)),
        (None, N_TASKS, N_ROWS),
    ]


def test_chunk_dedup_distributes_hot_key_across_tasks(spark, docs, monkeypatch):
    def stub_cut_out(contents, repeats, min_run):
        return repeats.withColumn("kept", F.lit(b""))

    monkeypatch.setattr(chunk_dedup, "cut_out", stub_cut_out)
    with default_settings(spark, SHUFFLE_JOIN_SETTINGS):
        duplicate_chunks = chunk_dedup.remove_repeated_chunks(docs)
        assert largest_task_share(duplicate_chunks) < 0.5
        assert duplicate_chunks.count() == N_ROWS // 3
        assert rows(duplicate_chunks.filter("stays").select("doc_id")) == [(0,)]


def test_collected_parts_join_distributes_hot_key_across_tasks(spark, docs):
    skewed_df = docs.selectExpr("IF(text = 'a copy', NULL, doc_id) AS doc_id", "text")
    contents = select_keyed_contents(skewed_df).withColumn(
        "content", F.expr("sha2(string(rand(1)), 512)")
    )
    offsets = contents.select("doc_id", "text_hash", F.lit(5).alias("start"))
    with default_settings(spark, SMALL_PARTITION_SETTINGS):
        joined_df = with_collected_parts(contents, offsets, "places")
        assert largest_task_share(joined_df) < 0.25
        assert rows(joined_df.groupBy("places.start").count()) == [([5], N_ROWS)]
