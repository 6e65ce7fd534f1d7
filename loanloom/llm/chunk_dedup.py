"""Substring deduplication by content-defined chunking with a gear hash (Xia et al., 2014).

A rolling hash of the last 16 bytes determines chunk boundaries, so a passage is chunked the same
way regardless of its position, and an insertion affects only nearby chunks. Chunks are compared by
a 128-bit digest; the first occurrence of each is kept and later ones are removed.

A passage's ends share chunks with the surrounding text, and a short passage may contain no complete
chunk. Where chunk matching is inconclusive, an exact pass compares sliding windows of the minimum
match length:

1. Equal windows have the same anchor, so a window with a unique anchor cannot be a duplicate.
2. An anchor is resolved if matched chunks cover all its windows, as inside long duplicates.
3. The bytes around each unresolved anchor are shuffled to a bucket, where all windows are compared.
4. Oversized buckets are split using progressively longer anchors, up to the full window.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    BATCH_BYTES,
    build_binary_array,
    iter_bounded_batches,
    flatten_binary_array,
    concat_index_ranges,
)
from loanloom.llm.deep_shallow import KEY_BYTES
from loanloom.llm.documents import select_keyed_contents, with_collected_parts
from loanloom.llm.repeats import cut_out, preaggregate_counts, with_origin_salt
from loanloom.llm.suffix_dedup import find_anchor_runs, rebatch_by_bucket
from loanloom.operators.frames import union_all
from loanloom.session import task_count
from loanloom.workspace import materialize

HASH_BITS = 16
# Gear hash lookup table: one random number per byte value.
GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(256 * HASH_BITS // 8), "<u2")
# Anchor lengths as fractions of a window: the first for all text, the rest for oversized buckets.
ANCHOR_FRACTIONS = (0.5, 0.75, 0.92, 1.0)
# Maximum number of windows a task compares at once. Larger buckets are split.
MAX_BUCKET_WINDOWS = 1 << 16

_CHUNK_SCHEMA = "doc_id long, text_hash long, start long, size long, high long, low long, copies long"
_RUN_SCHEMA = "doc_id long, text_hash long, start long, size long, bucket long, periodic boolean, copies long"
_SEGMENT_SCHEMA = "doc_id long, text_hash long, start long, n_windows long, bucket long, content binary"
_WINDOW_COUNT_SCHEMA = (
    "doc_id long, text_hash long, span_start long, end long, copies long"
)
_DUPLICATE_COLUMNS = ("doc_id", "text_hash", "start", "end", "stays")


@dataclass(frozen=True)
class Chunker:
    """Splits texts at the character boundary with the minimum hash in every ``span`` positions.

    Chunks average about ``span / 2`` bytes. Testing the hash against a mask would occasionally leave
    long gaps. With winnowing, two copies of a passage are chunked identically except for at most
    their first ``span + 16`` and last ``span`` bytes (Schleimer, Wilkerson and Aiken, 2003).

    The exception is a boundary with the same hash as the previous one, which is skipped to avoid
    fragmenting periodic text. Such text is split every ``max_bytes``, on a character boundary.
    """

    span: int = 80
    max_bytes: int = 128

    def __post_init__(self):
        if not 0 < self.span <= self.max_bytes:
            raise ValueError(f"{self} cannot cut a text")

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Returns the sorted chunk boundaries for the UTF-8 texts delimited by ``offsets``."""
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        # Near the start of a text, the rolling hash still depends on the previous text.
        can_split = is_char_start.copy()
        can_split[
            concat_index_ranges(offsets[:-1], np.minimum(np.diff(offsets), HASH_BITS))
        ] = False
        hashes = np.where(
            can_split, np.insert(compute_gear_hashes(data), 0, 0), 2**HASH_BITS - 1
        )
        # Force a span that crosses two texts to have its minimum at their boundary.
        hashes[offsets] = 0
        minima = _find_window_minima(hashes, self.span)
        is_new_hash = np.append(True, np.diff(hashes[minima]) != 0)
        is_boundary = np.zeros_like(can_split)
        is_boundary[minima[is_new_hash & can_split[minima]]] = is_boundary[offsets] = (
            True
        )

        bounds = np.flatnonzero(is_boundary)
        n_forced = (np.diff(bounds) - 1) // self.max_bytes
        steps = concat_index_ranges(np.ones_like(n_forced), n_forced)
        forced_bounds = np.repeat(bounds[:-1], n_forced) + self.max_bytes * steps
        for _ in range(3):
            forced_bounds += ~is_char_start[forced_bounds]
        is_boundary[forced_bounds] = True
        return np.flatnonzero(is_boundary)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Computes ``hash = 2 * hash + GEAR[byte]`` at each byte. Each pass doubles the bytes covered."""
    hashes, width = GEAR[data], 1
    while width < HASH_BITS:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _find_window_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Returns the indices that hold the minimum of at least one window of ``span`` values."""
    extrema = np.pad(values, span - 1)
    for ufunc in (np.minimum, np.maximum):
        width = 1
        while width < span:
            step = min(width, span - width)
            extrema = ufunc(extrema[:-step], extrema[step:])
            width += step
    return np.flatnonzero(extrema == values)


def remove_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_run: int = 100
) -> DataFrame:
    """Removes duplicate chunks and passages, keeping the first by ``doc_id`` and then position.

    Adjacent duplicates must total at least ``min_run`` bytes, so common short sentences are kept.
    Every duplicate passage of that length, and of at least eight bytes, is matched in full
    regardless of chunk boundaries.

    Null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same id
    and text count as one document: they get the same result and are not duplicates of each other.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the byte spans that are ``repeated``
    (including first occurrences) and ``removed``, and the remaining ``text``. Characters are never
    split. Null or empty text is returned as empty, and long texts are chunked without truncation.
    Empty input produces no rows, and other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            yield _chunk_batch(_deduplicate_and_sort(batch), chunker)

    contents = select_keyed_contents(docs)
    chunks = _find_duplicates(
        contents.mapInArrow(chunk_batches, _CHUNK_SCHEMA), "high", "low"
    ).select(*_DUPLICATE_COLUMNS)
    chunks = materialize(chunks, "repeated-chunks")
    window = max(min_run, KEY_BYTES)
    unresolved_runs = _filter_unresolved_runs(
        _find_candidate_runs(contents, window), chunks
    )
    duplicates = chunks.unionByName(
        _find_repeated_windows(
            _extract_segments(contents, unresolved_runs, window), window
        )
    )
    cleaned = cut_out(contents, duplicates, min_run)
    return cleaned.withColumn("text", F.col("kept").cast("string")).drop("kept")


def _find_duplicates(occurrences: DataFrame, *value: str) -> DataFrame:
    """Returns all occurrences of duplicated values with their ``end``. ``stays`` flags the first."""
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "start")
    window_spec = Window.partitionBy(*value, "origin")
    return (
        with_origin_salt(occurrences)
        .repartition(*value, "origin")
        .withColumn("place", sort_key)
        .select(
            "*",
            F.min("place").over(window_spec).alias("earliest"),
            F.max("place").over(window_spec).alias("latest"),
        )
        .filter("copies != 1 OR earliest != latest")
        .selectExpr(
            "*", "start + size AS end", "copies > 0 AND place = earliest AS stays"
        )
    )


def _get_anchor_lengths(window: int) -> list[int]:
    return [max(KEY_BYTES, round(window * fraction)) for fraction in ANCHOR_FRACTIONS]


def _find_candidate_runs(contents: DataFrame, window: int) -> DataFrame:
    """Finds runs of windows with a duplicated anchor.

    ``stays`` is true if none of the run's windows can have an earlier occurrence.
    """
    anchor_length = _get_anchor_lengths(window)[0]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_and_sort, iter_bounded_batches(batches)):
            rows, starts, counts, buckets, n_anchors = find_anchor_runs(
                batch["content"], window, anchor_length
            )
            columns = {
                "start": starts,
                "size": counts + window - 1,
                "bucket": buckets,
                "periodic": n_anchors > 1,
                "copies": preaggregate_counts(pa.array(buckets), n_anchors),
            }
            yield _with_document_keys(batch, rows, columns)

    runs = _find_duplicates(contents.mapInArrow(find_runs, _RUN_SCHEMA), "bucket")
    runs = runs.withColumn("stays", F.expr("stays AND NOT periodic"))
    return materialize(runs.select(*_DUPLICATE_COLUMNS, "bucket"), "candidate-runs")


def _filter_unresolved_runs(runs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Keeps all runs of an anchor if any of them may contain duplicates missed by chunk matching."""

    def find_unresolved_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *fields, buckets = batch["spans"].flatten().flatten()
            starts, ends, is_kept = (field.to_numpy(False) for field in fields)
            # Shift each document's spans into a disjoint range.
            shifts = np.repeat(
                np.arange(len(batch)) << 32, batch["spans"].value_lengths()
            )
            spans = np.stack([starts, ends]) + shifts
            is_chunk = buckets.is_null().to_numpy(False)
            is_removed = _is_covered_by_chunks(spans, spans[:, is_chunk & ~is_kept])
            is_resolved = is_removed | is_kept & _is_covered_by_chunks(
                spans, spans[:, is_chunk]
            )
            yield pa.record_batch({"bucket": buckets.filter(~is_chunk & ~is_resolved)})

    buckets = (
        runs.unionByName(chunks, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end", "stays", "bucket")).alias("spans"))
        .mapInArrow(find_unresolved_buckets, "bucket long")
    )
    return runs.join(
        materialize(buckets.distinct(), "unsettled-anchors"), "bucket", "left_semi"
    )


def _is_covered_by_chunks(spans: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Returns a mask of the spans covered by chunks. Both inputs are ``[starts, ends]`` arrays."""
    starts = np.setdiff1d(chunks[0], chunks[1])
    ends = np.setdiff1d(chunks[1], chunks[0])
    return spans[1] <= np.append(0, ends)[np.searchsorted(starts, spans[0], "right")]


def _extract_segments(contents: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Extracts each run's bytes, plus one lookahead byte to detect a truncated final character."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_and_sort, iter_bounded_batches(batches)):
            texts = [text + b" " for text in batch["content"].to_pylist()]
            rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
            starts, ends, buckets = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
            segment_bytes = [texts[row][start : end + 1] for row, start, end in spans]
            columns = {
                "start": starts,
                "n_windows": ends - starts - window + 1,
                "bucket": buckets,
                "content": pa.array(segment_bytes, pa.large_binary()),
            }
            yield _with_document_keys(batch, rows, columns)

    runs = runs.select("doc_id", "text_hash", "start", "end", "bucket")
    docs_with_runs = with_collected_parts(contents, runs, "runs", "inner")
    return materialize(
        docs_with_runs.mapInArrow(extract_from_batches, _SEGMENT_SCHEMA), "segments"
    )


def _find_repeated_windows(segments: DataFrame, window: int) -> DataFrame:
    """Returns the spans of duplicated windows in the segments, trimmed to character boundaries."""

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bucket(batches):
            spans = _WindowBatch(batch, window).tallies()
            yield spans.filter(spans["copies"].to_numpy() != 1)

    counts_by_level, to_compare = [], []
    for anchor_length in _get_anchor_lengths(window)[1:]:
        bucket_sizes = segments.groupBy("bucket").agg(F.sum("n_windows").alias("size"))
        oversized = bucket_sizes.filter(F.col("size") > MAX_BUCKET_WINDOWS).select(
            "bucket"
        )
        oversized = materialize(oversized, "crowded-buckets")
        if oversized.isEmpty():
            break
        to_compare.append(segments.join(oversized, "bucket", "left_anti"))
        refined = _refine_segments(
            segments.join(oversized, "bucket", "left_semi"), window, anchor_length
        )
        counts_by_level.append(materialize(refined, "segments"))
        segments = counts_by_level[-1].filter("copies > 0").select(*segments.columns)

    counts_by_level.append(
        union_all([*to_compare, segments])
        .repartition(task_count(segments.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare_windows, _WINDOW_COUNT_SCHEMA)
    )
    # A batch's first occurrence of a window is still removed if a later level finds an earlier one.
    columns = "doc_id", "text_hash", "span_start AS start", "end", "copies > 0 AS stays"
    duplicates = union_all(
        df.filter("copies != 1").selectExpr(*columns) for df in counts_by_level
    )
    return materialize(duplicates, "repeated-windows")


def _refine_segments(segments: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Splits segments into shorter runs with a longer anchor, counting their windows per batch."""

    def refine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, 16 * BATCH_BYTES // window):
            yield _WindowBatch(batch, window).finer_segments(anchor_length)

    schema = f"{_WINDOW_COUNT_SCHEMA}, start long, n_windows long, bucket long, content binary"
    return segments.mapInArrow(refine_batches, schema)


class _WindowBatch:
    """The windows in a batch of segments, in corpus order and deduplicated by position.

    ``copies`` holds the result of ``preaggregate_counts`` on their bytes, capped at 2.
    """

    def __init__(self, segments: pa.RecordBatch, window: int):
        self.segments, self.window = segments, window
        self.data, self.offsets = flatten_binary_array(segments["content"])
        self.to_document = segments["start"].to_numpy() - self.offsets[:-1]
        keys = _get_document_keys(segments)
        counts = segments["n_windows"].to_numpy()
        shifts = {key: rank << 32 for rank, key in enumerate(sorted(set(keys)))}
        shifted_starts = (
            np.array([shifts[key] for key in keys]) + segments["start"].to_numpy()
        )
        _, order = np.unique(
            concat_index_ranges(shifted_starts, counts), return_index=True
        )
        self.rows = np.repeat(np.arange(len(segments)), counts)[order]
        self.starts = concat_index_ranges(self.offsets[:-1], counts)[order]
        values = sliding_window_view(self.data, window)[self.starts].ravel()
        self.copies = preaggregate_counts(
            build_binary_array(values, np.arange(0, len(values) + 1, window))
        ).clip(max=2)

    def tallies(self, split_mask: np.ndarray | bool = False) -> pa.RecordBatch:
        """Merges adjacent windows with equal ``copies`` into spans, trimmed to whole characters."""
        is_run_start, rows, starts, ends = self._runs(split_mask)
        for _ in range(3):
            starts += self.data[starts] & 0xC0 == 0x80
            ends -= self.data[ends] & 0xC0 == 0x80
        shifts = self.to_document[rows]
        spans = {
            "span_start": starts + shifts,
            "end": ends + shifts,
            "copies": self.copies[is_run_start],
        }
        return _with_document_keys(self.segments, rows, spans)

    def finer_segments(self, anchor_length: int) -> pa.RecordBatch:
        """Returns ``tallies`` as segments split at anchor changes. Known duplicates need no anchor."""
        rows, starts, counts, hashes, _ = find_anchor_runs(
            self.segments["content"], self.window, anchor_length
        )
        buckets = np.zeros(len(self.data), np.int64)
        buckets[concat_index_ranges(self.offsets[rows] + starts, counts)] = np.repeat(
            hashes, counts
        )
        buckets = np.where(self.copies > 0, buckets[self.starts], 0)
        split_mask = buckets != np.roll(buckets, 1)
        is_run_start, rows, starts, ends = self._runs(split_mask)
        text = self.data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        segment_bytes = [text[start : end + 1] for start, end in spans]
        columns = {
            "start": starts + self.to_document[rows],
            "n_windows": ends - starts - self.window + 1,
            "bucket": buckets[is_run_start],
            "content": pa.array(segment_bytes, pa.large_binary()),
        }
        span_counts = self.tallies(split_mask)
        return pa.record_batch(
            dict(zip(span_counts.column_names, span_counts.columns)) | columns
        )

    def _runs(self, split_mask: np.ndarray | bool) -> tuple[np.ndarray, ...]:
        is_run_start = (np.diff(self.starts, prepend=-2) != 1) | (
            self.copies != np.roll(self.copies, 1)
        )
        is_run_start |= split_mask
        ends = self.starts[np.roll(is_run_start, -1)] + self.window
        return is_run_start, self.rows[is_run_start], self.starts[is_run_start], ends


def _get_document_keys(batch: pa.RecordBatch) -> list[tuple]:
    keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
    return [(doc_id is None, doc_id, text_hash) for doc_id, text_hash in keys]


def _deduplicate_and_sort(batch: pa.RecordBatch) -> pa.RecordBatch:
    row_by_key = {key: row for row, key in enumerate(_get_document_keys(batch))}
    return batch.take([row_by_key[key] for key in sorted(row_by_key)])


def _with_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray, columns: dict
) -> pa.RecordBatch:
    keys = {name: batch[name].take(rows) for name in ("doc_id", "text_hash")}
    return pa.record_batch(keys | columns)


def _chunk_batch(batch: pa.RecordBatch, chunker: Chunker) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(batch["content"])
    bounds = chunker.bounds(data, offsets)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    spans = {"start": bounds[:-1] - offsets[rows], "size": np.diff(bounds)}
    return _with_document_keys(
        batch, rows, spans | _compute_digests(data, bounds[:-1], bounds[1:])
    )


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    text = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    digests = [xxhash.xxh3_128_digest(text[start:end]) for start, end in spans]
    digest_halves = np.frombuffer(b"".join(digests), "<i8")
    counts = preaggregate_counts(pa.array(digests, pa.binary()))
    return {"high": digest_halves[::2], "low": digest_halves[1::2], "copies": counts}
