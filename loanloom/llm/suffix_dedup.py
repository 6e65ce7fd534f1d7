"""Exact substring deduplication with a distributed suffix array (after Lee et al., 2022).

A window is a substring of ``window`` bytes. It is a duplicate if its suffix shares a prefix of that
length with a neighbour in the suffix array. A global sort of all suffixes would shuffle hundreds of
times the corpus size, so the array is built in buckets, with equal windows always in the same one:

1. Windows are bucketed by the hash of their anchor (minimizer), the fixed-length substring with the
   smallest hash. Consecutive windows usually share an anchor and are grouped into a run.
2. Runs with a unique anchor contain no duplicates and are dropped. This step shuffles only hashes.
3. The bytes of the remaining runs, called segments, are shuffled by bucket. Oversized buckets are
   split using longer anchors, up to the full window, so frequent passages do not cause task skew.
4. Each task sorts the suffixes in its buckets with ``deep_shallow`` and compares adjacent ones.

Hashes are used only for bucketing. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    BATCH_BYTES,
    iter_bounded_batches,
    iter_bounded_slices,
    flatten_binary_array,
    concat_index_ranges,
    sizes_to_offsets,
    sliding_uint64,
)
from loanloom.llm.deep_shallow import KEY_BYTES, sort_suffixes
from loanloom.llm.documents import select_keyed_contents, with_collected_parts
from loanloom.llm.repeats import cut_out, preaggregate_counts, with_origin_salt
from loanloom.operators.frames import union_all
from loanloom.session import task_count
from loanloom.workspace import materialize

# Anchor lengths as window fractions. The first applies to all text, the rest to oversized buckets.
ANCHOR_FRACTIONS = (0.32, 0.68, 0.92, 1.0)
# Sorting a bucket of this size takes about a second, which is cheaper than splitting it.
MAX_BUCKET_BYTES = 2 << 20
SUFFIXES_PER_SORT = 1 << 16
# Windows per block when computing anchors, sized so that their hashes fit in the CPU cache.
BLOCK_WINDOWS = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)
_RUN_SCHEMA = (
    "doc_id long, text_hash long, start long, n_windows long, bucket long, copies long"
)
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, content binary"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    All occurrences are removed, including the first, so no tie-breaking is needed. Occurrences may
    overlap or be in the same document, but never cross a document boundary. Duplicate rows and rows
    with a null id count like any other. Null or empty text has zero bytes, and text shorter than a
    window is left unchanged.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the
    ``kept`` bytes. A span may end inside a UTF-8 character. Long texts are not truncated. Empty
    input produces no rows, and extra columns are ignored.
    """
    if window < KEY_BYTES:
        raise ValueError(f"a window has at least {KEY_BYTES} bytes")
    anchor_lengths = sorted(
        {max(KEY_BYTES, round(window * frac)) for frac in ANCHOR_FRACTIONS}
    )
    contents = select_keyed_contents(docs)
    levels = [
        materialize(
            _find_candidate_segments(contents, window, anchor_lengths[0]), "segments"
        )
    ]
    to_sort = [levels[0].filter("copies > 0")]
    for anchor_length in anchor_lengths[1:]:
        sizes = (
            to_sort[-1]
            .groupBy("bucket")
            .agg(F.expr(f"sum(n_windows + {window - 1}) AS size"))
        )
        oversized = sizes.filter(F.col("size") > max_bucket_bytes).select("bucket")
        oversized = materialize(oversized, "crowded-buckets")
        if oversized.isEmpty():
            break
        refined = _refine_segments(
            to_sort[-1].join(oversized, "bucket", "left_semi"), window, anchor_length
        )
        levels.append(materialize(refined, "segments"))
        to_sort[-1] = to_sort[-1].join(oversized, "bucket", "left_anti")
        to_sort.append(levels[-1].filter("copies > 0"))

    # Each task sends only one copy of identical segments to the sort. All their windows are
    # already known to be duplicates.
    duplicate_spans = union_all(
        level.filter("copies != 1") for level in levels
    ).selectExpr(
        "doc_id", "text_hash", "start", f"start + n_windows + {window - 1} AS end"
    )
    spans = _repeated_spans(union_all(to_sort), window).unionByName(duplicate_spans)
    return cut_out(contents, spans.withColumn("stays", F.lit(False))).drop("repeated")


def _find_candidate_segments(
    contents: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the segments of all runs whose anchor occurs more than once in the corpus."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            *runs, buckets, n_anchors = find_anchor_runs(
                batch["content"], window, anchor_length
            )
            yield _build_run_batch(
                batch, *runs, buckets, preaggregate_counts(pa.array(buckets), n_anchors)
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
            runs = (field.to_numpy() for field in batch["runs"].flatten().flatten())
            yield _build_segment_batch(
                batch, window, np.zeros(len(batch), np.int64), rows, *runs
            )

    candidates = (
        with_origin_salt(contents.mapInArrow(find_runs, _RUN_SCHEMA))
        .withColumn(
            "n_batches", F.count("*").over(Window.partitionBy("bucket", "origin"))
        )
        .filter("copies != 1 OR n_batches > 1")
        .select("doc_id", "text_hash", "start", "n_windows", "bucket")
    )
    return with_collected_parts(contents, candidates, "runs", "inner").mapInArrow(
        extract_segments, _SEGMENT_SCHEMA
    )


def _refine_segments(segments: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Rebucket the segments' windows into shorter runs using a longer anchor."""
    max_batch_bytes = max(1, BATCH_BYTES * (window - anchor_length + 2) // window)

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, max_batch_bytes):
            *runs, _ = find_anchor_runs(batch["content"], window, anchor_length)
            yield _build_segment_batch(batch, window, batch["start"].to_numpy(), *runs)

    return segments.mapInArrow(split_segments, _SEGMENT_SCHEMA)


def _repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    """Return the spans covered by windows that occur more than once in their bucket."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bucket(batches):
            yield _find_repeated_spans(batch, window)

    return (
        segments.repartition(task_count(segments.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_spans, "doc_id long, text_hash long, start long, end long")
    )


def find_anchor_runs(contents: pa.Array, window: int, anchor_length: int) -> np.ndarray:
    """Group the consecutive windows of each text into runs that share an anchor.

    Returns an array with one column per run and five rows: text index, start offset in the text,
    window count, bucket and anchor occurrence count. The last can exceed one in periodic text.
    """
    data, offsets = flatten_binary_array(contents)
    words = sliding_uint64(data)
    bounds = np.union1d(offsets, offsets - window + 1)
    blocks = [np.empty((5, 0), np.int64)]
    for low in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        high = min(low + BLOCK_WINDOWS, len(data) - window + 1)
        hashes = _hash_substrings(words[low : high + window - KEY_BYTES], anchor_length)
        anchor_positions = _sliding_argmin(hashes, window - anchor_length + 1)
        is_run_start = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
        is_run_start[bounds[slice(*np.searchsorted(bounds, [low, high]))] - low] = True
        starts = np.flatnonzero(is_run_start) + low
        sizes = np.diff(starts, append=high)
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + window <= offsets[rows + 1]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        rows = rows[in_bounds]
        buckets = hashes[anchor_positions[starts - low]].view(np.int64)

        is_group_start = (np.diff(rows, prepend=-1) != 0) | (
            buckets != np.roll(buckets, 1)
        )
        first_idx = np.flatnonzero(is_group_start | (anchor_length == window))
        run_fields = (
            rows[first_idx],
            starts[first_idx] - offsets[rows[first_idx]],
            np.add.reduceat(sizes, first_idx),
        )
        blocks.append(
            np.stack(
                [
                    *run_fields,
                    buckets[first_idx],
                    np.diff(first_idx, append=len(starts)),
                ]
            )
        )
    return np.concatenate(blocks, axis=1)


def _hash_substrings(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position. Each pass combines two substring hashes."""
    hashes = words * _HASH_MULTIPLIER
    hashed_length = KEY_BYTES
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashed_length += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of every ``width`` consecutive hashes, comparing high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)


def _build_run_batch(
    batch: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    keys = {name: batch[name].take(rows) for name in ("doc_id", "text_hash")}
    return pa.record_batch(
        keys | dict(zip(("start", "n_windows", "bucket", "copies"), columns))
    )


def _build_segment_batch(
    batch: pa.RecordBatch, window: int, base_offsets: np.ndarray, *runs: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of runs, attaching bytes only to the first occurrence of each segment.

    Later occurrences are known duplicates and need no bucket, so adjacent ones are merged into one
    run. ``base_offsets`` holds the offset of each row's ``content`` within its document.
    """
    rows, starts, n_windows, buckets = np.stack(runs)[:, np.lexsort((runs[1], runs[0]))]
    texts = batch["content"].to_pylist()
    spans = zip(
        rows.tolist(), starts.tolist(), (starts + n_windows + window - 1).tolist()
    )
    segments = pa.array(
        [texts[row][start:end] for row, start, end in spans], pa.large_binary()
    )
    copies = preaggregate_counts(segments)

    is_contiguous = np.zeros(len(rows), bool)
    is_contiguous[1:] = (np.diff(rows) == 0) & (np.diff(starts) == n_windows[:-1])
    first_idx = np.flatnonzero(~is_contiguous | (copies > 0) | (np.roll(copies, 1) > 0))
    run_fields = (
        rows[first_idx],
        (base_offsets[rows] + starts)[first_idx],
        np.add.reduceat(n_windows, first_idx),
    )
    contents = segments.take(pa.array(first_idx, mask=copies[first_idx] == 0))
    run_batch = _build_run_batch(
        batch, *run_fields, buckets[first_idx], copies[first_idx]
    )
    return run_batch.append_column("content", contents)


def rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by bucket into batches that each hold a few complete buckets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        bounds = np.flatnonzero(
            np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])
        )
        suffix_offsets = sizes_to_offsets(batch["n_windows"].to_numpy())[bounds]
        groups = iter_bounded_slices(suffix_offsets, SUFFIXES_PER_SORT)
        *complete, last = (
            batch[bounds[group.start] : bounds[group.stop]] for group in groups
        )
        yield from complete
        pending = [last]
    yield from pending


def _find_repeated_spans(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort the suffixes of the distinct segments and map repeated spans back to every copy."""
    encoded = segments["content"].dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    _, first_rows, n_copies = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    data, offsets = flatten_binary_array(encoded.dictionary)
    n_windows = np.diff(offsets) - window + 1
    _, bucket_starts = np.unique(
        segments["bucket"].to_numpy()[first_rows], return_index=True
    )
    suffix_starts = concat_index_ranges(offsets[:-1], n_windows)
    suffix_array, equals_previous = sort_suffixes(
        data, suffix_starts, np.add.reduceat(n_windows, bucket_starts), window
    )

    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array[equals_previous | np.roll(equals_previous, -1)]] = True
    is_repeated[suffix_starts[np.repeat(n_copies > 1, n_windows)]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    span_offsets = np.searchsorted(starts, offsets)
    n_spans = np.diff(span_offsets)[segment_ids]
    rows = np.repeat(np.arange(len(segments)), n_spans)
    span_idx = concat_index_ranges(span_offsets[segment_ids], n_spans)
    shift = (segments["start"].to_numpy() - offsets[segment_ids])[rows]
    keys = {name: segments[name].take(rows) for name in ("doc_id", "text_hash")}
    bounds = {
        "start": starts[span_idx] + shift,
        "end": ends[span_idx] + shift + window - 1,
    }
    return pa.record_batch(keys | bounds)
