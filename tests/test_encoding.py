import random

import pytest

from loanloom.errors import DuplicateColumnError, TooManyCategoriesError
from loanloom.operators import encoding, ranking, vocabulary
from loanloom.operators.encoding import apply_label_encoding, one_hot
from loanloom.operators.vocabulary import fit_label_encoding, fit_vocabularies
from loanloom.plans import encodings
from loanloom.sources.store import Store
from loanloom.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import in_order, rows


def test_one_hot_creates_indicator_per_value_in_code_point_order(table):
    encoded = one_hot(table("id int, c string", *enumerate(EDGE_CASE_STRINGS)))
    categories = sorted(value for value in EDGE_CASE_STRINGS if value is not None)
    assert [feature.name for feature in encoded.features] == [
        f"c_{category}" for category in categories
    ]
    assert rows(encoded.rows) == [
        (id_, value, *(int(value == category) for category in categories))
        for id_, value in enumerate(EDGE_CASE_STRINGS)
    ]


def test_all_null_column_produces_no_indicators(table):
    encoded = one_hot(table("id int, c string", (1, None)))
    assert encoded.rows.columns == ["id", "c"]
    assert rows(encoded.long("id")) == []


def test_predefined_categories_determine_output_columns(table):
    encoded = one_hot(
        table("c string", ("B",), ("New",)), {"c": "is_"}, {"c": ["A", "B"]}
    )
    assert encoded.rows.columns == ["c", "is_A", "is_B"]
    assert rows(encoded.rows) == [("B", 0, 1), ("New", 0, 0)]


def test_one_hot_encodes_numeric_categories(table):
    encoded = one_hot(table("status tinyint", (0,), (1,)), {"status": "is_"})
    assert encoded.columns == ["is_0", "is_1"]
    assert rows(encoded.rows) == [(0, 1, 0), (1, 0, 1)]


def test_one_hot_rejects_column_name_collision(table):
    with pytest.raises(DuplicateColumnError, match="c_X"):
        one_hot(table("c string, c_x int", ("X", 1)))


def test_one_hot_rejects_high_cardinality_column(spark):
    n_values = vocabulary.MAX_INDICATORS + 1
    with pytest.raises(TooManyCategoriesError, match="remark"):
        one_hot(spark.range(n_values).selectExpr("'x' AS kind", "string(id) AS remark"))


def test_label_encoding_uses_first_seen_order_and_applies_to_new_rows(table):
    train_df = table(
        "pos bigint, c string",
        (40, "web"),
        (7, None),
        (30, ""),
        (9, "web"),
        (31, "Web"),
    )
    codes_df = fit_label_encoding(train_df, "pos")
    assert rows(apply_label_encoding(train_df, codes_df, ["c"])) == [
        (7, -1),
        (9, 0),
        (30, 1),
        (31, 2),
        (40, 0),
    ]
    new_df = table("id int, c string", (1, "kiosk"), (2, "Web"))
    assert rows(apply_label_encoding(new_df, codes_df, ["c"])) == [(1, -1), (2, 2)]


def test_encodes_large_vocabularies_with_distributed_ranking_and_join(
    table, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_WINDOW", 100)
    rng = random.Random(1)
    words = [None, *(f"w{n}" for n in range(3 * encoding.MAX_INLINE_CODES))]
    input_rows = [
        (pos, rng.choice(words), rng.choice("ab")) for pos in range(0, 6000, 3)
    ]
    df = table("pos bigint, many string, few string", *input_rows)
    large_vocab, small_vocab = (
        [*dict.fromkeys(row[i] for row in input_rows if row[i])] for i in (1, 2)
    )

    encoded_df = apply_label_encoding(
        df, fit_label_encoding(df, "pos"), ["many", "few"]
    )
    assert rows(encoded_df) == [
        (p, large_vocab.index(m) if m else -1, small_vocab.index(f))
        for p, m, f in input_rows
    ]
    vocab_df = fit_vocabularies({"t": df}, "pos").filter("column_name = 'many'")
    assert rows(vocab_df.select("value", "sorted_index", "first_seen_code")) == [
        (word, index, large_vocab.index(word))
        for index, word in enumerate(sorted(large_vocab))
    ]


def test_one_hot_all_appends_indicators_after_original_columns(
    spark, awkward_folder, output
):
    encodings.one_hot_all(spark, awkward_folder, output)
    original_df = read_table(spark, awkward_folder, "previous_application")
    stored = Store(spark, output).read_features("previous_application_encoded")
    assert stored.rows.columns == original_df.columns + stored.columns
    assert {"outcome_a", "outcome_A"} <= {feature.name for feature in stored.features}
    assert stored.rows.count() == original_df.count()


def test_bureau_encoded_stores_no_string_columns(spark, awkward_folder, output):
    encodings.bureau_encoded(spark, awkward_folder, output)
    stored = Store(spark, output).read_features("bureau_encoded")
    assert "string" not in dict(stored.rows.dtypes).values()
    indicators = [
        feature.name for feature in stored.features if feature.kind == "indicator"
    ]
    assert indicators == sorted(indicators)


def test_label_encoding_round_trips_with_stored_codes(spark, awkward_folder, output):
    encoded_df = encodings.label_encode(spark, awkward_folder, output).select(
        "sk_id_curr", "housing"
    )
    codes_df = Store(spark, output).read("codes").filter("column_name = 'housing'")
    value_by_code = {row.code: row.value for row in codes_df.collect()}
    original_df = read_table(spark, awkward_folder, "application_train").select(
        *encoded_df.columns
    )
    assert in_order(
        (id_, value_by_code.get(code)) for id_, code in encoded_df.collect()
    ) == rows(original_df)
