"""Occurrence counting and span removal shared by both substring deduplication operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import Span, iter_bounded_batches, merge_spans
from loanloom.llm.documents import with_collected_parts

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def preaggregate_counts(
    values: pa.Array, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return each value's total count in the batch at its first occurrence, and 0 elsewhere."""
    codes = values.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    counts = np.zeros(len(codes), np.int64)
    counts[is_first] = np.bincount(codes, weights)
    return counts


def with_origin_salt(occurrences_df: DataFrame) -> DataFrame:
    """Add an ``origin`` salt column to spread hot keys across shuffle partitions.

    The salt is null for rows given nonzero ``copies`` by ``preaggregate_counts``, so they are
    shuffled together: one row per batch, regardless of the value's frequency. The remaining rows
    are known duplicates and are salted with their source partition id.
    """
    return occurrences_df.withColumn(
        "origin", F.when(F.col("copies") == 0, F.spark_partition_id())
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def cut_out(
    contents_df: DataFrame, repeats_df: DataFrame, min_run: int = 1
) -> DataFrame:
    """Merge each document's repeated spans and remove runs of at least ``min_run`` bytes.

    ``repeats_df`` has ``doc_id``, ``text_hash``, ``start``, ``end`` and ``stays``, which flags
    spans to retain. Returns one row per row of ``contents_df``: ``doc_id``, ``n_bytes``, the
    ``repeated`` and ``removed`` runs, and the remaining bytes in ``kept``.
    """

    def merge_and_filter_spans(spans: Iterator[Span]) -> list[Span]:
        return [
            (start, end) for start, end in merge_spans(spans) if end - start >= min_run
        ]

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            texts, repeat_lists = batch["content"].to_pylist(), batch["repeats"]
            spans = zip(
                *(
                    field.to_numpy(False).tolist()
                    for field in repeat_lists.flatten().flatten()
                )
            )
            repeated, removed = [], []
            for count in repeat_lists.value_lengths().fill_null(0).to_pylist():
                doc_spans = [next(spans) for _ in range(count)]
                repeated.append(
                    merge_and_filter_spans((start, end) for start, end, _ in doc_spans)
                )
                removed.append(
                    merge_and_filter_spans(
                        (start, end) for start, end, keep in doc_spans if not keep
                    )
                )
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "repeated": pa.array(repeated, ARROW_SPANS_TYPE),
                "removed": pa.array(removed, ARROW_SPANS_TYPE),
                "kept": pa.array(map(_remove_spans, texts, removed), pa.large_binary()),
            }
            yield pa.record_batch(columns)

    repeats_df = repeats_df.select("doc_id", "text_hash", "start", "end", "stays")
    return with_collected_parts(contents_df, repeats_df, "repeats").mapInArrow(
        remove_repeats,
        f"doc_id long, n_bytes long, repeated {SPANS_TYPE}, removed {SPANS_TYPE}, kept binary",
    )


def _remove_spans(text: bytes, runs: list[Span]) -> bytes:
    bounds = [0, *(bound for run in runs for bound in run), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
