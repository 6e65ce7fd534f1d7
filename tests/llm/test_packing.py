import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import packing, queries
from loanloom.llm.packing import (
    PackingConfig,
    Piece,
    pack_sequences,
    build_padded_sequences,
)
from tests.llm.corpus import build_edge_case_rows, generate_text, load_fixture_rows
from tests.llm.test_token_files import reference_token_ids
from tests.support import data_folder, rows


def encode_document(text):
    return reference_token_ids(text, queries.PACKING_VOCABULARY, queries.PACKING_END_ID)


def make_pieces(*lengths):
    return [Piece(i, length, 0, bytes(4 * length)) for i, length in enumerate(lengths)]


def sequence_lengths(pieces):
    """Return sorted sequence lengths, asserting that each sequence is contiguous from offset 0."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    totals = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, total = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and min(lengths) > 0
        totals.append(total)
    return sorted(totals)


def test_packing_uses_best_fit_and_evicts_fullest_sequence():
    config = PackingConfig(capacity=10, n_open=2, max_padding=10)
    sequences = packing._pack_best_fit(make_pieces(5, 7, 2, 10, 6, 4), config)
    assert [([p.length for p in s.pieces], s.is_open) for s in sequences] == [
        ([10], False),
        ([7, 2], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_eviction_tie_fills_and_closes_oldest_sequence():
    first, *_ = packing._pack_best_fit(
        make_pieces(6, 6, 7), PackingConfig(10, n_open=2, max_padding=1)
    )
    assert [(p.doc_id, p.length) for p in first.pieces] == [(0, 6), (2, 4)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.integers(1, 4), st.integers(0, 16))
def test_preserves_tokens_and_at_most_one_sequence_exceeds_max_padding(
    lengths, n_open, max_padding
):
    config = PackingConfig(16, n_open, max_padding)
    sequences = list(packing._pack_best_fit(make_pieces(*lengths), config))
    assert sum(sequence.is_open for sequence in sequences) <= n_open
    closed = list(packing._close_remaining_sequences(sequences, max_padding))
    tokens = [
        (p.doc_id, p.start + i)
        for s in closed
        for p in s.pieces
        for i in range(p.length)
    ]
    assert sorted(tokens) == [
        (doc_id, i) for doc_id, n in enumerate(lengths) for i in range(n)
    ]
    assert all(0 <= s.free == 16 - sum(p.length for p in s.pieces) < 16 for s in closed)
    assert sum(sequence.free > max_padding for sequence in closed) <= 1


def test_packs_each_token_exactly_once_for_edge_case_rows(corpus):
    documents = [
        *build_edge_case_rows(),
        *((i, generate_text(i, i % 90)) for i in range(200)),
    ]
    config = PackingConfig(capacity=256, n_open=4, max_padding=3, fan_in=2)
    packed_df = pack_sequences(
        corpus(documents).repartition(5), queries.get_packing_tokenizer(), config
    )
    pieces = packed_df.collect()
    token_counts = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = [(doc_id, encode_document(text)) for doc_id, text in documents]
    assert token_counts == Counter(
        (i, len(ids), *token) for i, ids in encoded for token in enumerate(ids)
    )
    lengths = sequence_lengths(pieces)
    assert 253 <= lengths[1] and lengths[-1] <= 256

    padded = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 256, 2**31).collect()
    }
    assert (
        sorted((np.frombuffer(r.ids, "<u4") != 2**31).sum() for r in padded.values())
        == lengths
    )
    for piece in pieces:
        sequence = padded[piece.sequence_id]
        assert len(sequence.ids) == 1024 and piece.offset in sequence.offsets
        assert sequence.ids.startswith(piece.ids, 4 * piece.offset)


def test_empty_input_returns_no_sequences(corpus):
    assert rows(pack_sequences(corpus([]), queries.get_packing_tokenizer())) == []


def test_query_covers_all_documents_within_padding_limit(spark):
    tokens_by_doc = {
        i: encode_document(text)
        for i, text in load_fixture_rows("sf0.001", "doc_id", "text")
    }
    pieces = sorted(queries.packed_pieces(spark, data_folder("sf0.001")).collect())
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert 2032 <= lengths[1] and lengths[-1] <= 2048
