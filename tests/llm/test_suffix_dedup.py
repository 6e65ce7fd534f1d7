import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import queries, suffix_dedup
from loanloom.llm.deep_shallow import sort_suffixes
from loanloom.llm.suffix_dedup import find_anchor_runs, remove_repeated_substrings
from tests.llm.corpus import build_edge_case_rows, generate_text, load_fixture_rows
from tests.support import data_folder, in_order, rows

FRAGMENTS = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 30])


def expected_removals(documents, window_size):
    """Compute the expected removals by brute force, counting every byte window in the corpus."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        t[i : i + window_size]
        for _, t in texts
        for i in range(len(t) - window_size + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        cleaned = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        results.append((doc_id, len(text), list(map(tuple, spans.tolist())), cleaned))
    return in_order(results)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(FRAGMENTS, min_size=1).map(b"".join), st.integers(1, 45), st.integers(1, 3)
)
def test_sort_suffixes_matches_builtin_sort(text, depth, n_buckets):
    text += b"z" * (depth + n_buckets)
    buckets = np.array_split(np.arange(len(text) - depth + 1), n_buckets)
    data = np.frombuffer(text, np.uint8)
    sizes = np.array(list(map(len, buckets)))
    order, equals_previous = sort_suffixes(data, np.concatenate(buckets), sizes, depth)
    expected = sorted(
        (n, text[i : i + depth]) for n, bucket in enumerate(buckets) for i in bucket
    )
    assert sorted(order) == list(range(len(order)))
    assert [text[i : i + depth] for i in order] == [prefix for _, prefix in expected]
    assert equals_previous.tolist() == [
        a == b for a, b in zip([None, *expected], expected)
    ]


@pytest.mark.parametrize("anchor", [8, 19, 30])
def test_runs_cover_each_window_once_and_equal_windows_share_bucket(
    monkeypatch, anchor
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_WINDOWS", 97)
    texts = [
        "",
        "x" * 29,
        *["y"] * 300,
        "z" * 30,
        "abc" * 90,
        generate_text(1, 99),
        "é" + generate_text(1, 80),
    ]
    texts, bucket_by_window, seen = [text.encode() for text in texts], {}, []
    for row, run_start, n_windows, bucket, _ in find_anchor_runs(
        pa.array(texts), 30, anchor
    ).T:
        for start in range(run_start, run_start + n_windows):
            assert (
                bucket_by_window.setdefault(texts[row][start : start + 30], bucket)
                == bucket
            )
            seen.append((row, start))
    assert seen == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 29)
    ]


def test_keeps_duplicates_shorter_than_window(corpus):
    shared = generate_text(1, 100)[:200]
    docs_df = corpus(
        [
            (1, f"A{shared}B"),
            (2, f"CC{shared}"),
            (3, f"{shared[:199]}D"),
            (4, shared[1:]),
        ]
    )
    cleaned_df = remove_repeated_substrings(docs_df).select("doc_id", "removed")
    assert rows(cleaned_df) == [(1, [(1, 201)]), (2, [(2, 202)]), (3, []), (4, [])]


def test_removals_match_brute_force_on_edge_cases(corpus):
    documents = [
        *build_edge_case_rows(),
        (1, "q" * 200),
        (2, "r" * 201),
        (3, generate_text(5, 60) * 2),
    ]
    assert rows(remove_repeated_substrings(corpus(documents))) == expected_removals(
        documents, 200
    )


def test_splits_oversized_buckets_without_changing_result(corpus, monkeypatch):
    rng = random.Random(0)
    bucket_sizes = []
    original_repeated_spans = suffix_dedup._repeated_spans

    def make_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    def repeated_spans_spy(segments, window):
        lengths_df = segments.selectExpr("bucket", "length(content) AS size")
        bucket_sizes.extend(
            size for _, size in rows(lengths_df.groupBy("bucket").sum("size"))
        )
        return original_repeated_spans(segments, window)

    monkeypatch.setattr(suffix_dedup, "_repeated_spans", repeated_spans_spy)
    documents = [
        (i, f"{make_padding()}a frequent line of thirty bytes{make_padding()}")
        for i in range(600)
    ]
    documents += [(-i, "=" * (30 + i)) for i in range(1, 60)]
    cleaned_df = remove_repeated_substrings(
        corpus(documents), window=40, max_bucket_bytes=500
    )
    assert rows(cleaned_df) == expected_removals(documents, 40)
    assert max(bucket_sizes) <= 500


def test_handles_empty_input_and_null_text(corpus):
    assert rows(remove_repeated_substrings(corpus([]))) == []
    assert rows(remove_repeated_substrings(corpus([(1, None)]))) == [(1, 0, [], b"")]


def test_repeated_substrings_query_matches_brute_force(spark):
    removals = expected_removals(load_fixture_rows("sf0.001", "doc_id", "text"), 200)
    assert rows(queries.repeated_substrings(spark, data_folder("sf0.001"))) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned in removals
    ]
