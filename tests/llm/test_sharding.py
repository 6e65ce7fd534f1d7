import zlib
from collections import Counter, defaultdict

import pytest

from loanloom.llm import queries
from loanloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import build_edge_case_rows, generate_text, load_fixture_rows
from tests.support import data_folder, in_order, get_query_plan, rows


def assert_balanced_and_contiguous(assignments, n_shards):
    slots, sizes = defaultdict(list), Counter()
    for row in assignments:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    mean = sizes.total() / n_shards
    tolerance = max(0.001 * mean, max(row.size for row in assignments) / 2)
    for shard in range(n_shards):
        assert abs(sum(sizes[i] for i in range(shard)) - shard * mean) <= tolerance


@pytest.mark.parametrize("n_shards", [1, 40])
def test_assigns_one_slot_per_edge_case_row(corpus, n_shards):
    assignments = assign_shards(corpus(build_edge_case_rows()), n_shards).collect()
    assert_balanced_and_contiguous(assignments, n_shards)
    expected = in_order(
        (i, len((text or "").encode()) + 16, text) for i, text in build_edge_case_rows()
    )
    assert (
        in_order((row.doc_id, row.size, row.payload.text) for row in assignments)
        == expected
    )


def test_splits_only_skewed_groups_across_shards(corpus):
    texts = [
        "a copy " * 9 if i % 3 == 0 else generate_text(i // 2, 10) for i in range(3000)
    ]
    docs_df = corpus([*enumerate(texts), (-1, "x" * 500)])
    sharded_df = assign_shards(docs_df, 9, range_bytes=5000)
    plan_tree = get_query_plan(sharded_df).split("\n\n")[0]
    assert plan_tree.count("Exchange") == 1 and "Python" not in plan_tree
    assignments = sharded_df.collect()
    assert_balanced_and_contiguous(assignments, 9)
    shards_per_text = Counter(
        text for text, _ in {(row.payload.text, row.shard) for row in assignments}
    )
    assert [text for text, n in shards_per_text.items() if n > 1] == [texts[0]]

    resharded_df = assign_shards(docs_df.repartition(7), 9, range_bytes=5000)
    assert rows(resharded_df.drop("payload")) == rows(sharded_df.drop("payload"))


@pytest.mark.parametrize("repeated", [(7, "a copy " * 9), (None, None)])
def test_splits_heavily_duplicated_rows_across_shards(corpus, repeated):
    documents = [
        repeated if i % 3 == 0 else (i, generate_text(i, 4)) for i in range(900)
    ]
    sharded_df = assign_shards(corpus(documents), 20)
    assignments = sharded_df.collect()
    assert_balanced_and_contiguous(assignments, 20)
    assert in_order((row.doc_id, row.payload.text) for row in assignments) == in_order(
        documents
    )
    assert (
        len({row.shard for row in assignments if row.payload.text == repeated[1]}) > 2
    )
    assert rows(sharded_df) == in_order(map(tuple, assignments))


def test_write_shards_preserves_full_rows(spark, corpus, output):
    docs_df = corpus([(i, generate_text(i, 5)) for i in range(50)])
    write_shards(docs_df, output, 3)
    stored_df = spark.read.parquet(output)
    assert_balanced_and_contiguous(stored_df.collect(), 3)
    assert rows(stored_df.select("payload.*")) == rows(docs_df)


def test_empty_input_returns_no_shards(corpus):
    assert rows(assign_shards(corpus([]), 4)) == []


def test_shards_query_balances_forty_shards(spark):
    assignments = queries.shards(spark, data_folder("sf0.01")).collect()
    assert_balanced_and_contiguous(assignments, 40)
    assert in_order((*row[:4], row.grown_shard) for row in assignments) == in_order(
        (i, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for i, text in load_fixture_rows("sf0.01", "doc_id", "text")
    )
