"""Sort-based exact deduplication of document contents.

Normalised texts are range-partitioned using sampled splitters. Spark sorts each range by the full
content, which makes duplicates adjacent, and each row is compared byte for byte with the previous
one. Text equality is never determined by a hash.

A large duplicate group spans several splitters and is therefore spread across several ranges. Each
range reduces its share to one row, and those few rows are compared in full in a second pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.documents import (
    doc_id,
    select_rows_by_key,
    row_key,
    text_hash,
    text_or_empty,
)
from loanloom.llm.ranges import MAX_RANGES, array_literal, find_range_index
from loanloom.session import task_count
from loanloom.workspace import materialize

ASCII_WHITESPACE = r"[\x20\x09-\x0D]+"
SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 1_000_000
# Prefix length for range partitioning. A hash suffix separates texts with the same prefix.
SPLITTER_BYTES = 16


def find_exact_duplicate_groups(
    docs: DataFrame, ignore_pattern: str = ASCII_WHITESPACE, n_ranges: int | None = None
) -> DataFrame:
    """Group texts that are identical after removing all matches of ``ignore_pattern``.

    Each group keeps the row whose original text has the most code points, breaking ties by smallest
    id, nulls last. Null, empty and blank texts form one group. Duplicate rows are counted
    individually, and at most one of them is kept. ``n_ranges`` defaults to one per task.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text, and ``text_hash`` of the original. Long texts are not
    truncated. Empty input returns no rows, and other columns are ignored.
    """
    n_ranges = min(n_ranges or task_count(docs.sparkSession), MAX_RANGES)
    splitters = _sample_splitters(docs, ignore_pattern, n_ranges)
    runs = materialize(
        _assign_duplicate_runs(_normalise_documents(docs, ignore_pattern), splitters),
        "equal-runs",
    )

    content_window = Window.partitionBy("split_content")
    boundary_groups = runs.filter("split_content IS NOT NULL").select(
        "range",
        "run",
        F.min("best").over(content_window).alias("whole_best"),
        F.sum("run_size").over(content_window).alias("whole_size"),
    )
    canonical = F.coalesce("whole_best", "best")
    # Safe to broadcast: ``boundary_groups`` has at most two rows per range, one per splitter.
    return runs.join(F.broadcast(boundary_groups), ["range", "run"], "left").select(
        "doc_id",
        canonical["row_key"]["doc_id"].alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("opens_run") & (canonical["range"] == F.col("range"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignore_pattern: str = ASCII_WHITESPACE
) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` keeps, preserving all columns."""
    return select_rows_by_key(
        docs, find_exact_duplicate_groups(docs, ignore_pattern).filter("kept")
    )


def _normalise_documents(docs: DataFrame, ignore_pattern: str) -> DataFrame:
    """Compute the normalised ``content``, its ``content_key`` and a salted ``range_key``.

    The salt spreads duplicates across ranges.
    """
    df = docs.select(
        doc_id(),
        text_hash(),
        (-F.length(text_or_empty())).alias("brevity"),
        F.regexp_replace(text_or_empty(), ignore_pattern, "")
        .cast("binary")
        .alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    prefix = F.rpad(
        F.hex(F.substring("content", 1, SPLITTER_BYTES)), 2 * SPLITTER_BYTES, "0"
    )
    salt = F.hex(
        F.hash("doc_id", "text_hash", F.spark_partition_id()).bitwiseAND(0xFFFFFF)
    )
    df = df.withColumn(
        "content_key", F.concat(prefix, F.substring("text_sha256", 1, 16))
    )
    return df.withColumn("range_key", F.concat("content_key", salt))


def _sample_splitters(docs: DataFrame, ignore_pattern: str, n_ranges: int) -> list[str]:
    """Return evenly spaced keys from a bounded sample. They affect load balancing, not results."""
    sample_size = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
    sample = docs.sample(fraction=sample_size / max(docs.count(), sample_size), seed=0)
    keys = sorted(
        key
        for (key,) in _normalise_documents(sample, ignore_pattern)
        .select("range_key")
        .collect()
    )
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


def _assign_duplicate_runs(df: DataFrame, splitters: list[str]) -> DataFrame:
    """Assign each row a ``range``, a ``run`` of duplicates within it, and the run's canonical row.

    If a run may cross a range boundary, its first row retains the content as ``split_content``.
    """
    partitioned_df = df.withColumn(
        "range", find_range_index(F.col("range_key"), splitters, "string")
    )
    partitioned_df = partitioned_df.drop("range_key").repartitionById(
        len(splitters) + 1, "range"
    )

    sort_window = Window.partitionBy("range").orderBy(
        "content", "brevity", F.asc_nulls_last("doc_id"), "text_hash"
    )
    bounds = array_literal(splitters, "string")
    is_at_boundary = F.exists(
        F.array(F.col("range") - 1, F.col("range")),
        lambda bound_index: F.get(bounds, bound_index).startswith(F.col("content_key")),
    )
    cumulative_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    equals_previous = F.lag("content").over(sort_window).eqNullSafe(F.col("content"))
    return (
        partitioned_df.withColumn("opens_run", ~equals_previous)
        .withColumn("run", F.count_if("opens_run").over(cumulative_window))
        .withColumn(
            "split_content",
            F.when(F.col("opens_run") & is_at_boundary, F.col("content")),
        )
        .select(
            *(
                "doc_id",
                "text_hash",
                "text_sha256",
                "range",
                "run",
                "opens_run",
                "split_content",
            ),
            F.min(F.struct("brevity", row_key(), "range"))
            .over(run_window)
            .alias("best"),
            F.count("*").over(run_window).alias("run_size"),
        )
    )
