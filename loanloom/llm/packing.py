"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task keeps a bounded number of sequences open and assigns each document to the best fit. If a
document fits in none, the fullest sequence is closed to make room (Csirik and Johnson, 2001).
Sequences still open when the tasks finish are repacked in rounds, merging many tasks' output at a
time until one group remains. Only these open sequences are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.batches import iter_bounded_batches, broadcast
from loanloom.llm.documents import content, doc_id
from loanloom.llm.tokenizing import ID_TYPE, DocumentTokenizer
from loanloom.operators.frames import union_all
from loanloom.workspace import materialize

PIECES_PER_BATCH = 1000
# Sequence id layout, high to low bits: round, task or group (26 bits), counter (32 bits).
_GROUP_BITS, _COUNTER_BITS = 26, 32
_LONG_COLUMNS = (
    "sequence_id",
    "offset",
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "group",
)
_PACKED_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_LONG_COLUMNS, pa.int64()), "ids": pa.binary(), "open": pa.bool_()}
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    If a sequence must be closed with more than ``max_padding`` free slots, it is first filled with
    a prefix of the document that did not fit. With ``max_padding=capacity``, only documents longer
    than a sequence are split. One task merges the open sequences of ``fan_in`` others, so it holds
    at most ``fan_in * n_open * capacity`` tokens.
    """

    capacity: int = 2048
    n_open: int = 32
    max_padding: int = 16
    fan_in: int = 64

    def __post_init__(self):
        if (
            self.capacity < 1
            or self.n_open < 1
            or self.max_padding < 0
            or self.fan_in < 2
        ):
            raise ValueError(f"{self} leaves no room to pack")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, offset: int, count: int) -> "Piece":
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + count) * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


@dataclass
class _Sequence:
    free: int
    pieces: list[Piece]
    is_open: bool = False

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head = piece.part(0, self.free)
        self.pieces.append(head)
        self.free -= head.length
        return piece.part(head.length, piece.length)


def pack_sequences(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Every token, including the end-of-document token, belongs to exactly one piece. Each piece has
    its ``sequence_id`` and ``offset`` in that sequence (contiguous from 0); ``doc_id``, its
    ``start`` in the document, ``length`` and ``doc_tokens``; and ``ids`` as little-endian unsigned
    32-bit integers. At most one sequence has more than ``config.max_padding`` free slots.

    A null or empty text yields only the end-of-document token. Each row is a separate document,
    even if its id is null or duplicated. Ties between equally full sequences are broken in FIFO
    order. Sequence ids are unique but not consecutive. Long texts fill whole sequences. Empty input
    returns no rows, and other columns are ignored.

    Splitting and placement depend on the input's partitioning and row order. These can vary between
    runs after a join, so save the result rather than relying on recomputing it.
    """
    broadcast_tokenizer = broadcast(docs.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_best_fit(
            _split_into_pieces(batches, broadcast_tokenizer.value, config.capacity),
            config,
        )
        return _to_record_batches(sequences, 0, TaskContext.get().partitionId())

    packed_df = docs.select(doc_id(), content()).mapInArrow(
        pack_partition, from_arrow_schema(_PACKED_PIECE_SCHEMA)
    )
    rounds = [materialize(packed_df, "sequences")]
    while (
        max_group_id := rounds[-1].where("open").agg(F.max("group")).first()[0]
    ) is not None:
        repacked_df = _repack_open_sequences(
            rounds[-1].where("open"), config, len(rounds), max_group_id < config.fan_in
        )
        rounds.append(materialize(repacked_df, "sequences"))
    return union_all(packed_df.where("NOT open") for packed_df in rounds).drop(
        "group", "open"
    )


def build_padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each sequence's ``ids``, right-padded with ``pad_id``, and its piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, capacity: int
) -> Iterator[Piece]:
    """Tokenize documents, splitting long ones into ``capacity``-token pieces and a remainder."""
    for batch in iter_bounded_batches(batches):
        ids, offsets = tokenizer.encode(batch["content"])
        for document_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            tokens = ids[doc_start:doc_end]
            for start in range(0, len(tokens), capacity):
                yield Piece(
                    document_id,
                    len(tokens),
                    start,
                    tokens[start : start + capacity].tobytes(),
                )


def _pack_best_fit(
    pieces: Iterable[Piece], config: PackingConfig
) -> Iterator[_Sequence]:
    """Pack pieces by best fit. Yield sequences as they close, then the open ones, fullest first."""
    get_free_slots = attrgetter("free")
    open_sequences: list[_Sequence] = []
    for piece in pieces:
        if (
            len(open_sequences) == config.n_open
            and open_sequences[-1].free < piece.length < config.capacity
        ):
            fullest = open_sequences.pop(0)
            if fullest.free > config.max_padding:
                piece = fullest.take(piece)
            yield fullest
        best_fit_index = bisect_left(open_sequences, piece.length, key=get_free_slots)
        fits = best_fit_index < len(open_sequences)
        sequence = (
            open_sequences.pop(best_fit_index)
            if fits
            else _Sequence(config.capacity, [])
        )
        sequence.take(piece)
        if sequence.free:
            insort(open_sequences, sequence, key=get_free_slots)
        else:
            yield sequence
    for sequence in open_sequences:
        sequence.is_open = True
        yield sequence


def _close_remaining_sequences(
    sequences: Iterable[_Sequence], max_padding: int
) -> Iterator[_Sequence]:
    """Close the remaining sequences, filling gaps over ``max_padding`` from the emptiest one."""
    remaining = sorted(sequences, key=attrgetter("free"), reverse=True)
    while remaining:
        sequence = remaining.pop()
        while remaining and sequence.free > max_padding:
            source = remaining[0]
            piece = source.pieces.pop()
            source.free += piece.length
            if (remainder := sequence.take(piece)).length:
                source.take(remainder)
            elif not source.pieces:
                remaining.pop(0)
        sequence.is_open = False
        yield sequence


def _repack_open_sequences(
    open_pieces: DataFrame,
    config: PackingConfig,
    round_number: int,
    is_final_round: bool,
) -> DataFrame:
    """Repack the open sequences of every ``fan_in`` groups together, longest pieces first."""

    def repack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        rows = table.sort_by(sort_keys).select(Piece._fields).to_pylist()
        sequences = _pack_best_fit((Piece(**row) for row in rows), config)
        if is_final_round:
            sequences = _close_remaining_sequences(sequences, config.max_padding)
        batches = _to_record_batches(sequences, round_number, table["group"][0].as_py())
        return pa.Table.from_batches(batches, _PACKED_PIECE_SCHEMA)

    grouped = open_pieces.withColumn(
        "group", F.expr(f"`group` div {config.fan_in}")
    ).groupBy("group")
    return grouped.applyInArrow(repack_group, from_arrow_schema(_PACKED_PIECE_SCHEMA))


def _to_record_batches(
    sequences: Iterable[_Sequence], round_number: int, group_id: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        first_id = (round_number << _GROUP_BITS | group_id) << _COUNTER_BITS
        for sequence_id, sequence in enumerate(sequences, first_id):
            sequence_fields = {
                "sequence_id": sequence_id,
                "group": group_id,
                "open": sequence.is_open,
            }
            offset = 0
            for piece in sequence.pieces:
                yield {
                    **sequence_fields,
                    **piece._asdict(),
                    "offset": offset,
                    "length": piece.length,
                }
                offset += piece.length

    for batch in batched(iter_rows(), PIECES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), _PACKED_PIECE_SCHEMA)
