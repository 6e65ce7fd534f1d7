import random
from itertools import combinations

import pytest
import xxhash

from loanloom.llm import queries, simhash
from loanloom.llm.components import connected_components
from tests.llm.corpus import build_edge_case_rows, generate_text, load_fixture_rows
from tests.support import data_folder, in_order, rows


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def expected_groups(documents):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a[1] ^ b[1]).bit_count() <= 2
    ]
    component_by_node = reference_connected_components(fingerprints, edges)
    return in_order(
        (*row, in_order(component_by_node[row])[0][0]) for row in fingerprints
    )


def make_near_duplicates():
    words = generate_text(1, 900).split()
    return [(50 - i, " ".join(["changed"] * i + words[i:])) for i in range(12)]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(corpus):
    documents = build_edge_case_rows() + make_near_duplicates()
    actual = rows(simhash.find_near_duplicate_groups(corpus(documents)))
    assert in_order(
        (row[0], row[1] % 2**64, row[2]) for row in actual
    ) == expected_groups(documents)
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 1


def test_drop_near_duplicates_keeps_one_full_row_per_group(corpus):
    text = generate_text(1, 300)
    docs_df = corpus(
        [(2, text), (2, text), (3, text.upper()), (None, "x"), (8, None), (7, " ")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df.select("doc_id")) == [(2,), (7,), (None,)]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_all_pairs_within_hamming_distance(table, distance):
    rng, values = random.Random(distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))):
        bits = [0, 63, *rng.sample(range(1, 63), 6)]
        for _ in range(40):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    fingerprints_df = table(
        "fingerprint bigint", *((simhash._to_signed_int64(value),) for value in values)
    )
    pairs = rows(simhash.find_similar_pairs(fingerprints_df, distance))
    expected = {
        frozenset(p)
        for p in combinations(values, 2)
        if (p[0] ^ p[1]).bit_count() <= distance
    }
    assert {frozenset(value % 2**64 for value in pair) for pair in pairs} == expected


def test_path_and_star_graphs_each_form_one_component(table):
    edges = [
        *((i, i + 1) for i in range(60)),
        *((100, i) for i in range(101, 150)),
        (-1, -2),
    ]
    labels = dict(
        rows(connected_components(table("a bigint, b bigint", *edges, (7, 7), (5, 4))))
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: {n for n in labels if labels[n] == labels[node]} for node in labels
    } == expected


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprint_is_independent_of_block_size(monkeypatch, width):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 7)
    for text in (generate_text(3, 200), "a" + " " * 50 + "b", "x" * 40):
        assert simhash._compute_simhash(
            text.encode(), width
        ) % 2**64 == reference_fingerprint(text, width)


def test_empty_input_returns_no_rows(corpus):
    assert rows(simhash.drop_near_duplicates(corpus([]))) == []


def test_near_copies_query_matches_brute_force(spark):
    expected = expected_groups(load_fixture_rows("sf0.001", "doc_id", "text"))
    result_df = queries.near_copies(spark, data_folder("sf0.001"))
    assert rows(result_df) == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
