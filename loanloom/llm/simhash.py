"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) joined on anchor points.

Anchors (Afrati et al., 2014) are the codewords of a covering code: the Hamming code of length 63
with one free bit. Every 64-bit fingerprint is within one bit of its assigned anchor (``home``), so
all fingerprints within ``d`` bits of it are within ``1 + d`` bits of that anchor. Each distinct
fingerprint is replicated to the anchors in that radius and compared with those assigned to them.

At most 64 fingerprints are assigned to an anchor, so no corpus can produce a hot key, and the cost
is linear in the number of distinct fingerprints. The replication factor grows steeply with ``d``:
about 16 for one bit, 340 for two and 5,300 for three.
"""

import operator
import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.components import connected_components
from loanloom.llm.documents import select_rows_by_key, select_keyed_contents, row_key
from loanloom.operators.frames import create_local_dataframe
from loanloom.operators.skew import lookup_join
from loanloom.session import task_count
from loanloom.workspace import materialize

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
MAX_DISTANCE = 3
HASH_SEED = 42
# Long texts are split into words in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20

_WHITESPACE = re.compile(rb"\s")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest id, or null if all its ids are null), ``kept`` (true for the document with that id) and
    ``text_hash``. Null texts and texts without words have fingerprint 0 and are grouped normally.
    Rows with the same id and text get the same result. If different texts share an id, the one with
    the smaller ``text_hash`` is kept. All shingles of a long text contribute to its fingerprint,
    and tied bits are 0. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    labels_df = connected_components(
        find_similar_pairs(fingerprints_df, max_distance)
    ).toDF("fingerprint", "label")
    labelled_df = lookup_join(fingerprints_df, labels_df, "fingerprint")
    labelled_df = labelled_df.withColumn("label", F.coalesce("label", "fingerprint"))
    labelled_df = materialize(labelled_df, "labelled-fingerprints")
    groups_df = labelled_df.groupBy("label").agg(
        F.min(row_key()).alias("first"), F.count("*").alias("n")
    )
    canonical_keys_df = materialize(groups_df.filter("n > 1").drop("n"), "first-copies")
    canonical_key = F.coalesce("first", row_key())
    return lookup_join(labelled_df, canonical_keys_df, "label").select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == row_key()).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns."""
    return select_rows_by_key(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter("kept"),
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a signed bigint ``fingerprint`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            simhashes = [
                _compute_simhash(text.as_py(), shingle_words)
                for text in batch["content"]
            ]
            keys = batch.drop_columns("content")
            yield keys.append_column("fingerprint", pa.array(simhashes, pa.int64()))

    return select_keyed_contents(docs).mapInArrow(
        compute_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )


def find_similar_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair could be joined on either fingerprint's assigned anchor. Only the larger is needed, so
    fingerprints are not replicated to anchors smaller than their own. Pairs assigned to the same
    anchor appear in both orders.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    spark = fingerprints_df.sparkSession
    fingerprint = F.col("fingerprint")
    # Repartition because Spark sizes tasks by input, and the output is hundreds of times larger.
    distinct_df = fingerprints_df.select(fingerprint).distinct()
    distinct_df = distinct_df.repartition(task_count(spark), F.xxhash64(fingerprint))
    anchored_df = distinct_df.withColumn(
        "syndrome", _compute_syndrome(fingerprint)
    ).withColumn(
        "home",
        F.expr("IF(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome))"),
    )
    # Safe to broadcast: this table depends only on the distance and has under 700,000 masks.
    flip_masks_df = create_local_dataframe(
        spark,
        _build_flip_masks(COVERING_RADIUS + max_distance).items(),
        "syndrome int, flips array<bigint>",
    )
    probe_df = (
        anchored_df.join(F.broadcast(flip_masks_df), "syndrome")
        .select(fingerprint.alias("visitor"), "home", F.explode("flips").alias("flip"))
        .filter("visitor ^ flip >= home")
        .drop("home")
    )
    build_df = anchored_df.select(fingerprint.alias("resident"), "home")
    distance_predicate = f"bit_count(visitor ^ resident) BETWEEN 1 AND {max_distance}"
    join_condition = F.expr(f"visitor ^ flip = home AND {distance_predicate}")
    return probe_df.join(build_df.hint("shuffle_hash"), join_condition).select(
        "visitor", "resident"
    )


def _compute_syndrome(fingerprint: Column) -> Column:
    """Return the XOR of the set bit positions, which is 0 if and only if the value is an anchor."""
    syndrome = F.lit(0)
    for parity_bit in range(FINGERPRINT_BITS.bit_length() - 1):
        parity_mask = _to_signed_int64(
            sum(
                1 << position
                for position in range(FINGERPRINT_BITS)
                if position >> parity_bit & 1
            )
        )
        syndrome += F.shiftleft(
            F.bit_count(fingerprint.bitwiseAND(parity_mask)) % 2, parity_bit
        )
    return syndrome


def _build_flip_masks(radius: int) -> dict[int, list[int]]:
    """Map each syndrome to all XOR masks with at most ``radius`` set bits that yield an anchor."""
    masks_by_syndrome: dict[int, list[int]] = {
        syndrome: [] for syndrome in range(FINGERPRINT_BITS)
    }
    for n_bits in range(radius + 1):
        for positions in combinations(range(FINGERPRINT_BITS), n_bits):
            mask = sum(1 << position for position in positions)
            masks_by_syndrome[reduce(operator.xor, positions, 0)].append(
                _to_signed_int64(mask)
            )
    return masks_by_syndrome


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _iter_shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, n_words, start = [], 0, 0
    while start < len(text):
        whitespace_match = _WHITESPACE.search(text, start + BLOCK_BYTES)
        end = whitespace_match.start() if whitespace_match else len(text)
        new_words = text[start:end].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + new_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        n_words, start = n_words + len(new_words), end
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])
