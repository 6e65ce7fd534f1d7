import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from loanloom.errors import StoreError
from loanloom.llm import queries, token_files
from loanloom.llm.addressable_codes import TokenFile, encode_file
from loanloom.llm.tokenizing import DocumentTokenizer, get_vocabulary_path
from tests.llm.corpus import build_edge_case_rows, generate_text, load_fixture_rows
from tests.support import data_folder, in_order, rows

VOCABULARIES = [queries.STREAM_VOCABULARY, queries.PACKING_VOCABULARY]
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, *"aZ9'.,İßΣé\u0301你😀", "'s", "<|endoftext|>"]


@cache
def tokenizers_of(name):
    return DocumentTokenizer(get_vocabulary_path(name), 2), Tokenizer.from_file(
        get_vocabulary_path(name)
    )


def reference_token_ids(text, name=queries.STREAM_VOCABULARY, eos_id=2):
    return [
        *tokenizers_of(name)[1].encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS + [" "] * 8), max_size=20).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = tokenizers_of(name)[0].encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cache_overflow_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("loanloom.llm.tokenizing.CACHED_WORDS", 100)
    text = " ".join(f"{c} {c}{c} x{c}, {c}y." for c in map(chr, range(0x600)))
    for _ in range(2):
        assert tokenizers_of(name)[0].encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text, name)


def test_context_dependent_tokenizer_requires_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.STREAM_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="by_words"):
        DocumentTokenizer(path, 2)
    ids, _ = DocumentTokenizer(path, 2, by_words=False).encode(pa.array(["a\nb", ""]))
    assert ids.tolist() == [*tokenizer.encode("a\nb").ids, 2, 2]


class CountingReader:
    def __init__(self, data):
        self.data, self.bytes_read = data, 0

    def read_at(self, n_bytes, offset):
        self.bytes_read += n_bytes
        return self.data[offset : offset + n_bytes]


@pytest.mark.parametrize(
    "chunk_bits", [(8, 4, 4, 8, 8), (8,) * 4, (1, 2, 1) + (4,) * 7]
)
def test_random_access_reads_bounded_number_of_bytes(chunk_bits):
    rng = np.random.default_rng(0)
    ids = (rng.zipf(1.1, 200_001) % 70_000).astype(np.uint32)
    reader = CountingReader(
        encode_file(pa.array([1]), ids, np.array([0, len(ids)]), chunk_bits)
    )
    token_file = TokenFile(reader)
    np.testing.assert_array_equal(token_file.tokens(0, len(ids)), ids)
    np.testing.assert_array_equal(token_file.tokens(777, 5001), ids[777:5778])
    for position in (
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(len(ids), size=100).tolist(),
    ):
        reader.bytes_read = 0
        assert token_file.tokens(position).tolist() == [ids[position]]
        assert reader.bytes_read < 72 * len(chunk_bits)
    with pytest.raises(IndexError):
        token_file.tokens(len(ids))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, corpus, table, output):
    documents = [
        *build_edge_case_rows(),
        *((i * 37 % 101, generate_text(i, 30)) for i in range(101)),
    ]
    tokenizer = tokenizers_of(queries.STREAM_VOCABULARY)[0]
    token_files.write_token_files(corpus(documents), output, tokenizer, file_tokens=100)
    # Simulate a partial file left by an executor that was lost mid-write.
    Path(output, "tokens-000000-lost.dac").write_bytes(b"DAC1")
    stored = token_files.read_documents(spark, output).orderBy("start").collect()
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert [(row.doc_id,) for row in stored] == in_order(row[:1] for row in documents)
    assert [row.start for row in stored] == [0, *accumulate(map(len, ids[:-1]))]
    expected = in_order((i, tuple(reference_token_ids(text))) for i, text in documents)
    assert (
        in_order((row.doc_id, doc_tokens) for row, doc_tokens in zip(stored, ids))
        == expected
    )

    stream = [token for doc_tokens in ids for token in doc_tokens]
    valid_positions = [*range(0, len(stream) - 1, 997), len(stream) - 1]
    positions_df = table(
        "position bigint", *((p,) for p in [*valid_positions, 0, -1, None, len(stream)])
    )
    assert rows(token_files.read_tokens_at(positions_df, output)) == [
        (p, stream[p]) for p in valid_positions
    ]
    with pytest.raises(StoreError):
        token_files.write_token_files(corpus(documents), output, tokenizer)


def test_empty_input_writes_empty_stream(spark, corpus, output):
    token_files.write_token_files(
        corpus([]), output, tokenizers_of(queries.STREAM_VOCABULARY)[0]
    )
    assert rows(token_files.read_documents(spark, output)) == []


def test_token_stream_query_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sorted(load_fixture_rows("sf0.001", "doc_id", "text")):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.token_stream(spark, data_folder("sf0.001"))) == expected
