"""Sharding balanced by byte size, using histogram sort (Kale and Krishnan, 1993).

Each document gets a sort key. In each round, all partitions count the exact bytes between candidate
keys, and only intervals still outside tolerance are refined. Once all splitters are within
tolerance, the documents are shuffled once.

The key is a text hash followed by an id hash. This mixes sources evenly and colocates identical
texts, while still allowing a duplicate group too large for one shard to be split. If those
duplicates also share an id, their input position replaces the id as the tie-breaker.
"""

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.documents import doc_id, text_hash, text_or_empty
from loanloom.llm.ranges import MAX_RANGES, array_literal, find_range_index
from loanloom.workspace import intermediate_tables, materialize

# Per-record storage overhead in a shard, excluding the text.
RECORD_OVERHEAD_BYTES = 16
TEXT_BITS, ID_BITS = 42, 20
# Approximate number of histogram buckets per round, with at least 16 per unresolved interval.
PROBES_PER_ROUND = 8192
# Shards above this size are split into ranges, each sorted by a separate task.
RANGE_BYTES = 128 << 20


class Splitter(NamedTuple):
    """A boundary key with exact byte and row counts for all documents with smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


class _RangePartitioning(NamedTuple):
    """Range splitters, plus text hash prefixes whose tied keys left a splitter out of tolerance."""

    per_shard: int
    splitters: list[Splitter]
    tied_texts: set[int]


_ZERO_SPLITTER = Splitter(0, 0, 0)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    payload: Column | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return ``shard``, ``slot``, ``doc_id``, ``size`` and ``payload`` for each input row.

    ``size`` is the text's UTF-8 byte length (0 for null) plus the record overhead. ``slot`` is the
    zero-based index within the shard. ``payload`` is evaluated on the input row and defaults to
    the whole row.

    Each shard boundary deviates from its target by at most ``tolerance`` times the mean shard size
    or half the largest document, whichever is greater. Identical texts are split across shards only
    to meet that bound. The same applies to rows with the same id (including null) and text; each
    gets its own slot. Only the order among duplicates of a text split that way depends on input
    partitioning. With few or very long documents, some shards may be empty. Empty input returns no
    rows, and other columns are only used in the payload.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = docs.select(
        doc_id(),
        text_hash(),
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        (F.struct("*") if payload is None else payload).alias("payload"),
    ).withColumn("key", _build_shard_key(F.col("doc_id")))
    ranges_per_shard, splitters, tied_hashes = _find_ranges(
        keyed_df, n_shards, tolerance, range_bytes
    )
    if tied_hashes:
        keyed_df = _rekey_by_position(keyed_df, tied_hashes)
        ranges_per_shard, splitters, _ = _find_ranges(
            keyed_df, n_shards, tolerance, range_bytes
        )

    rows_below = [splitter.rows_below for splitter in [_ZERO_SPLITTER, *splitters]]
    slot_offsets = [
        n - rows_below[index - index % ranges_per_shard]
        for index, n in enumerate(rows_below)
    ]
    slot_offset = F.get(array_literal(slot_offsets, "bigint"), F.col("range"))
    range_window = Window.partitionBy("range").orderBy("key", "text_hash", "doc_id")
    return (
        keyed_df.withColumn(
            "range",
            find_range_index(F.col("key"), [s.key for s in splitters], "bigint"),
        )
        .repartitionById(n_shards * ranges_per_shard, "range")
        .select(
            F.expr(f"int(range div {ranges_per_shard}) AS shard"),
            (slot_offset + F.row_number().over(range_window) - 1).alias("slot"),
            *("doc_id", "size", "payload"),
        )
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, tolerance: float = 0.001
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    assign_shards(docs, n_shards, tolerance).write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    sizes_df: DataFrame,
    targets: list[float],
    tolerance_bytes: float,
    group_tolerance_bytes: float,
) -> list[Splitter]:
    """Find a splitter for each target cumulative byte count, within ``tolerance_bytes``.

    ``sizes_df`` has ``key`` and ``size``. A splitter may deviate by ``group_tolerance_bytes`` to
    keep identical texts together, and by any amount to keep identical keys together.
    """
    splitters_by_target: dict[float, Splitter] = {}
    # Each unresolved interval holds keys that differ only in their lowest ``interval_bits`` bits.
    interval_bits = TEXT_BITS + ID_BITS
    unresolved_intervals = (
        {0: (_ZERO_SPLITTER, sorted(set(targets), reverse=True))} if targets else {}
    )
    while unresolved_intervals:
        bucket_bits = max(
            0,
            interval_bits
            - max(4, (PROBES_PER_ROUND // len(unresolved_intervals)).bit_length() - 1),
        )
        next_intervals = {}
        for interval, buckets in _compute_histogram(
            sizes_df, list(unresolved_intervals), interval_bits, bucket_bits
        ).items():
            upper, pending_targets = unresolved_intervals[interval]
            for min_key, max_key, n_bytes, n_rows in buckets:
                lower = upper._replace(key=min_key)
                upper = Splitter(
                    max_key + 1, lower.bytes_below + n_bytes, lower.rows_below + n_rows
                )
                max_deviation = (
                    max(tolerance_bytes, group_tolerance_bytes)
                    if min_key >> ID_BITS == max_key >> ID_BITS
                    else tolerance_bytes
                )
                while pending_targets and pending_targets[-1] <= upper.bytes_below:
                    target = pending_targets.pop()
                    deviation, nearest = min(
                        (abs(s.bytes_below - target), s) for s in (lower, upper)
                    )
                    if deviation <= max_deviation or min_key == max_key:
                        splitters_by_target[target] = nearest
                    else:
                        next_intervals.setdefault(min_key >> bucket_bits, (lower, []))[
                            1
                        ].insert(0, target)
        unresolved_intervals = next_intervals
        interval_bits = bucket_bits
    return [splitters_by_target.get(target, _ZERO_SPLITTER) for target in targets]


def _build_shard_key(tie_breaker: Column) -> Column:
    hash_prefix = F.shiftleft(
        F.shiftrightunsigned("text_hash", 64 - TEXT_BITS), ID_BITS
    )
    return hash_prefix + F.shiftrightunsigned(F.xxhash64(tie_breaker), 64 - ID_BITS)


def _find_ranges(
    keyed_df: DataFrame, n_shards: int, tolerance: float, range_bytes: int
) -> _RangePartitioning:
    """Split each shard into the same number of ranges.

    Keys are materialized so that histogram rounds do not rescan the texts.
    """
    with intermediate_tables(keyed_df.sparkSession):
        sizes_df = materialize(keyed_df.select("key", "size"), "shard-keys")
        total_bytes, max_doc_bytes = (
            n or 0 for n in sizes_df.agg(F.sum("size"), F.max("size")).first()
        )
        ranges_per_shard = max(
            1,
            min(
                math.ceil(total_bytes / n_shards / range_bytes), MAX_RANGES // n_shards
            ),
        )
        n_ranges = n_shards * ranges_per_shard
        targets = [total_bytes * index / n_ranges for index in range(1, n_ranges)]
        tolerance_bytes = min(
            tolerance * total_bytes / n_shards, total_bytes / n_ranges / 4
        )
        splitters = find_splitters(
            sizes_df, targets, tolerance_bytes, max_doc_bytes / 2
        )
    # An out-of-tolerance splitter is at the tied key if below its target, otherwise one past it.
    tied_hashes = {
        (splitter.key - (splitter.bytes_below > target)) >> ID_BITS
        for splitter, target in zip(splitters, targets)
        if abs(splitter.bytes_below - target) > max(tolerance_bytes, max_doc_bytes / 2)
    }
    return _RangePartitioning(ranges_per_shard, splitters, tied_hashes)


def _rekey_by_position(keyed_df: DataFrame, tied_hashes: set[int]) -> DataFrame:
    """Rekey tied texts by input position, materializing them so task retries see the same keys."""
    is_tied = F.expr(
        f"shiftright(key, {ID_BITS}) IN ({', '.join(map(str, tied_hashes))})"
    )
    rekeyed_df = keyed_df.filter(is_tied).withColumn(
        "key", _build_shard_key(F.monotonically_increasing_id())
    )
    return keyed_df.filter(~is_tied).unionByName(materialize(rekeyed_df, "tied-rows"))


def _compute_histogram(
    sizes_df: DataFrame, intervals: list[int], interval_bits: int, bucket_bits: int
) -> dict[int, list[tuple]]:
    """Return each interval's sorted, non-empty buckets as (min key, max key, bytes, rows)."""
    buckets_df = (
        sizes_df.filter(
            f"shiftright(key, {interval_bits}) IN ({', '.join(map(str, intervals))})"
        )
        .groupBy(F.shiftright("key", bucket_bits).alias("cell"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    buckets_by_interval = defaultdict(list)
    for bucket, *stats in sorted(buckets_df.collect()):
        buckets_by_interval[bucket >> (interval_bits - bucket_bits)].append(
            tuple(stats)
        )
    return buckets_by_interval
