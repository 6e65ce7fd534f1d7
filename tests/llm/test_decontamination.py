import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import queries, queries_sql
from loanloom.llm.batches import sizes_to_offsets
from loanloom.llm.decontamination import find_benchmark_overlap, drop_contaminated
from loanloom.llm.wu_manber import PatternSet
from tests.llm.corpus import build_edge_case_rows, generate_text
from tests.support import (
    assert_same_table,
    data_folder,
    in_order,
    get_query_plan,
    rows,
    run_sql,
)

ITEM_SCHEMA = "item_id bigint, text string"
FRAGMENTS = st.sampled_from([b"a", b"b", b"\0", b"abababab", b"c" * 40])


def expected_overlap(documents, items):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in documents):
        matched_positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matching_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matching_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(map(str, item_ids - {None})),
                len(matched_positions),
            )
        )
    return in_order(results)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(FRAGMENTS, min_size=1, max_size=5).map(b"".join), max_size=8),
    st.lists(FRAGMENTS, max_size=200).map(b"".join),
)
def test_search_finds_all_occurrences(patterns, text):
    offsets = sizes_to_offsets(np.array(list(map(len, patterns))))
    matches = PatternSet(b"".join(patterns), offsets[:-1], offsets[1:]).search(text)
    assert sorted(matches) == [
        (i, n)
        for i in range(len(text))
        for n, p in enumerate(patterns)
        if text.startswith(p, i)
    ]


def test_overlap_matches_ten_words_but_not_nine_ignoring_case_and_punctuation(
    corpus, table
):
    benchmark = table(ITEM_SCHEMA, (1, "a b c d e f g h i j k"), (2, "Short item"))
    docs = corpus(
        [
            (1, "x B,c D-e_f\ng  h i j (K) y"),
            (2, "a b c d e f g h i"),
            (3, "j k; a short items list"),
            (4, "SHORT ITEM short item"),
        ]
    )
    assert rows(find_benchmark_overlap(docs.coalesce(1), benchmark)) == [
        (1, 12, [(1, 11)], ["1"], 10),
        (2, 9, [], [], 0),
        (3, 6, [], [], 0),
        (4, 4, [(0, 4)], ["2"], 4),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes and "Exchange" not in get_query_plan(clean_df)
    assert rows(clean_df.select("doc_id")) == [(2,), (3,)]


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_edge_cases_match_reference_across_block_sizes(corpus, table, block_bytes):
    items = [
        (10, generate_text(901, 30)),
        (9, generate_text(901, 15)),
        (9, generate_text(902, 12)),
        (None, generate_text(903, 11, "bb")),
        *[(3, "ONE")] * 2,
        (4, None),
        (5, "?!"),
        (6, generate_text(904, 14, "cc")),
        (7, "ka ri"),
    ]
    overlap_df = find_benchmark_overlap(
        corpus(build_edge_case_rows()),
        table(ITEM_SCHEMA, *items),
        block_bytes=block_bytes,
    )
    assert rows(overlap_df.drop("spans")) == expected_overlap(
        build_edge_case_rows(), items
    )


def test_empty_tables_have_no_overlap(corpus, table):
    assert rows(find_benchmark_overlap(corpus([]), table(ITEM_SCHEMA, (1, "x")))) == []
    assert rows(find_benchmark_overlap(corpus([(1, "x y")]), table(ITEM_SCHEMA))) == [
        (1, 2, [], [], 0)
    ]


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(folder, queries_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_leaks(spark, folder), expected)
