import hashlib
import re
from collections import defaultdict

import pytest

from loanloom.llm import exact_dedup, queries, queries_sql
from loanloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tests.llm.corpus import build_edge_case_rows, generate_text
from tests.support import (
    assert_same_table,
    data_folder,
    in_order,
    get_query_plan,
    rows,
    run_sql,
)


def expected_groups(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        normalised = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[normalised].append((-len(text or ""), doc_id is None, doc_id))
    return in_order(
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(corpus):
    docs = corpus(
        [
            (4, "a b"),
            (1, "ab"),
            (3, "a\nb"),
            (None, "a\tb"),
            (2, "A b"),
            (5, "a\u00a0b"),
        ]
    )
    assert rows(
        find_exact_duplicate_groups(docs).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    ) == [
        (1, 3, 4, False),
        (2, 2, 1, True),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 5, 1, True),
        (None, 3, 4, False),
    ]


@pytest.mark.parametrize("n_ranges", [1, 40])
def test_edge_cases_and_large_groups_match_reference(corpus, n_ranges):
    documents = [
        *build_edge_case_rows(),
        *((i, "the same" + " " * (i % 7)) for i in range(300)),
        *[(1000, "one row, many times")] * 200,
        *(
            (2000 + i, "a long shared beginning " + generate_text(i % 150, 5))
            for i in range(300)
        ),
    ]
    groups = find_exact_duplicate_groups(corpus(documents), n_ranges=n_ranges)
    assert rows(groups.drop("text_hash")) == expected_groups(documents)


def test_skewed_group_is_split_with_one_shuffle_and_no_python_udfs(corpus):
    docs = corpus(
        [(i, "copy" if i % 3 == 0 else generate_text(i, 8)) for i in range(3000)]
    )
    splitters = exact_dedup._sample_splitters(docs, " ", 20)
    runs = exact_dedup._assign_duplicate_runs(
        exact_dedup._normalise_documents(docs, " "), splitters
    )
    assert max(n for _, n in rows(runs.groupBy("range").count())) < 300
    plan_tree = get_query_plan(runs).split("\n\n")[0]
    assert plan_tree.count("Exchange") == 1 and "Python" not in plan_tree


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(corpus):
    docs = corpus(build_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df.select("doc_id")) == [
        row[:1] for row in expected_groups(build_edge_case_rows()) if row[3]
    ]


def test_breaks_id_and_text_ties_by_remaining_columns(table):
    docs = table(
        "doc_id bigint, text string, source string", (1, "x", "b"), (1, "x", "a")
    )
    assert rows(drop_exact_duplicates(docs)) == [(1, "x", "a")]


def test_empty_input_returns_no_rows(corpus):
    assert rows(drop_exact_duplicates(corpus([]))) == []


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(folder, queries_sql.EXACT_COPY_GROUPS)
    assert_same_table(queries.exact_copies(spark, folder), expected)
