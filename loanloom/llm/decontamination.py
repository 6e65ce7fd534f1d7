"""Detect benchmark passages in a corpus to keep test data out of the training set.

Documents and benchmark items are normalised to words delimited by single spaces. Each sliding
window of an item becomes a byte pattern, and ``wu_manber`` searches for all patterns in one pass.

Patterns are broadcast in size-bounded blocks. If the benchmark fits in one block, the corpus is not
shuffled. Each additional block requires another pass, whose matches are joined back to the corpus.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    BATCH_BYTES,
    iter_bounded_slices,
    broadcast,
    flatten_binary_array,
    concat_index_ranges,
    merge_spans,
    sizes_to_offsets,
)
from loanloom.llm.documents import content, doc_id, text_hash, with_collected_parts
from loanloom.llm.repeats import ARROW_SPANS_TYPE, SPANS_TYPE, total_span_length
from loanloom.llm.wu_manber import PatternSet
from loanloom.operators.frames import union_all
from loanloom.workspace import materialize

# Bytes of benchmark text per broadcast. The index takes about ten times as much memory.
BLOCK_BYTES = 4 << 20

_WORD_BYTES = frozenset(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_OVERLAP_TYPE = f"struct<n_words: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"
_ARROW_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": ARROW_SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)

BenchmarkItem = tuple[str | None, bytes]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. Null and empty texts have no words.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_words``, the matched word
    ``spans``, the matched word count ``n_hit``, and the matching ``item_ids`` as distinct, sorted
    strings. Items with a null id still match but are not listed. Long texts are not truncated.
    Empty input returns no rows, and other columns are ignored.
    """
    overlap_df = _with_overlap(docs, doc_id(), benchmark, window_words, block_bytes)
    return overlap_df.select(F.col("payload").alias("doc_id"), "overlap.*").withColumn(
        "n_hit", total_span_length(F.col("spans"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows where ``find_benchmark_overlap`` finds no match, preserving all columns."""
    overlap_df = _with_overlap(
        docs, F.struct("*"), benchmark, window_words, block_bytes
    )
    return overlap_df.filter("size(overlap.spans) = 0").select("payload.*")


class _WordSequence:
    """Normalised texts concatenated into one word sequence, separated by newline tokens."""

    def __init__(self, texts: Sequence[bytes]):
        joined = b" \n ".join(
            [b"", *(text.translate(_NORMALISATION_TABLE) for text in texts), b""]
        )
        data = np.frombuffer(joined, np.uint8)
        is_space = data == ord(" ")
        data = data.compress(np.append(True, ~(is_space[1:] & is_space[:-1])))
        self.line = data.tobytes()
        # Word n lies between spaces n and n + 1.
        self.spaces = np.flatnonzero(data == ord(" "))
        text_offsets = np.searchsorted(self.spaces, np.flatnonzero(data == ord("\n")))
        self.first_words = text_offsets[:-1]
        self.counts = np.diff(text_offsets) - 1


class _WindowIndex:
    """Inverted index from distinct window patterns to the benchmark items that contain them."""

    def __init__(self, items: Sequence[BenchmarkItem], window_words: int):
        self.item_ids = [item_id for item_id, _ in items]
        words = _WordSequence([text for _, text in items])
        sizes = np.minimum(words.counts, window_words)
        n_windows = np.where(sizes > 0, words.counts - sizes + 1, 0)
        word_offsets = concat_index_ranges(words.first_words, n_windows)
        sizes = np.repeat(sizes, n_windows)
        starts = words.spaces[word_offsets]
        ends = words.spaces[word_offsets + sizes] + 1
        windows = (words.line[start:end] for start, end in zip(starts, ends))
        pattern_ids = (
            pa.array(windows, pa.large_binary()).dictionary_encode().indices.to_numpy()
        )
        _, unique_indices, pattern_counts = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )
        self.patterns = PatternSet(
            words.line, starts[unique_indices], ends[unique_indices]
        )
        self.sizes = sizes[unique_indices]
        self.owner_offsets = sizes_to_offsets(pattern_counts)
        self.owners = np.repeat(np.arange(len(items)), n_windows)[
            np.argsort(pattern_ids)
        ]

    def overlaps(
        self, texts: Sequence[bytes], prior_overlaps: Sequence[list | None]
    ) -> Iterator[tuple]:
        """Yield ``(n_words, spans, item_ids)`` per text, merged with matches from prior blocks."""
        words = _WordSequence(texts)
        matches = np.fromiter(self.patterns.search(words.line), np.dtype((np.int64, 2)))
        word_offsets = np.searchsorted(words.spaces, matches[:, 0])
        rows = np.searchsorted(words.first_words, word_offsets, "right") - 1
        starts = word_offsets - words.first_words[rows]
        spans = defaultdict(list)
        patterns = defaultdict(set)
        for row, start, pattern_id in np.stack(
            [rows, starts, matches[:, 1]], axis=1
        ).tolist():
            spans[row].append((start, start + int(self.sizes[pattern_id])))
            patterns[row].add(pattern_id)
        for row, n_words in enumerate(words.counts.tolist()):
            item_ids = {
                item_id
                for matched_pattern in patterns[row]
                for item_id in self._items_with(matched_pattern)
            }
            for overlap in prior_overlaps[row] or ():
                spans[row] += [
                    (span["start"], span["end"]) for span in overlap["spans"]
                ]
                item_ids.update(overlap["item_ids"])
            yield n_words, merge_spans(spans[row]), sorted(item_ids - {None})

    def _items_with(self, pattern_id: int) -> list[str | None]:
        item_indices = self.owners[
            self.owner_offsets[pattern_id] : self.owner_offsets[pattern_id + 1]
        ]
        return [self.item_ids[item_index] for item_index in item_indices]


def _with_overlap(
    docs: DataFrame,
    payload: Column,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``payload`` and ``overlap`` for each row. Only the last block is searched lazily."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    keyed_df = docs.select(payload.alias("payload"), doc_id(), text_hash(), content())
    prior_overlaps = F.lit(None).cast(f"array<{_OVERLAP_TYPE}>")
    index, match_dfs = None, []
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if index:
            overlap_df = keyed_df.select(
                "doc_id", "text_hash", _build_overlap_column(index, prior_overlaps)
            )
            match_dfs.append(
                materialize(
                    overlap_df.filter("size(overlap.spans) > 0"), "benchmark-hits"
                )
            )
            index.destroy()
        index = broadcast(spark, _WindowIndex(items, window_words))
    if match_dfs:
        keyed_df = with_collected_parts(keyed_df, union_all(match_dfs), "earlier")
        prior_overlaps = F.col("earlier.overlap")
    return keyed_df.select("payload", _build_overlap_column(index, prior_overlaps))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield benchmark items in blocks of at most ``block_bytes``.

    An oversized item gets its own block. Always yields at least one block, which may be empty.
    """
    items = benchmark.select(F.col("item_id").cast("string"), content()).filter(
        "content != X''"
    )
    total_bytes = items.agg(F.sum(F.length("content"))).first()[0] or 0
    partitioned_df = items.repartition(
        total_bytes // block_bytes + 1, "item_id", "content"
    ).distinct()
    block, size = [], 0
    for item_id, text in (
        partitioned_df.toLocalIterator()
        if total_bytes > block_bytes
        else items.collect()
    ):
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text)
    yield block


def _build_overlap_column(index: Broadcast, prior_overlaps: Column) -> Column:
    @F.arrow_udf(_OVERLAP_TYPE)
    def find_overlap(contents: pa.Array, prior_results: pa.Array) -> pa.Array:
        overlaps = [
            overlap
            for rows in iter_bounded_slices(
                flatten_binary_array(contents)[1], BATCH_BYTES
            )
            for overlap in index.value.overlaps(
                contents[rows].to_pylist(), prior_results[rows].to_pylist()
            )
        ]
        return pa.array(overlaps, _ARROW_OVERLAP_TYPE)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it for a filter and again for output.
    return find_overlap.asNondeterministic()("content", prior_overlaps).alias("overlap")
