import math

import pytest

from loanloom.operators import aggregates, rollups
from loanloom.operators.columns import prefix_columns
from loanloom.operators.encoding import one_hot
from loanloom.operators.rollups import Rollup
from loanloom.plans.history import roll_up_history
from tests.support import assert_same_table, get_query_plan, rows

HISTORY_SCHEMA = "key bigint, id bigint, kind string, amount double"
PAYMENTS = [
    (1, 10, "A", 1.0),
    (1, 10, "A", 1.0),
    (1, None, None, math.nan),
    (1, 11, "B", 4.0),
    (2, 12, "B", None),
    (None, 13, "C", 9.0),
]


@pytest.fixture
def history(table):
    return table(HISTORY_SCHEMA, *PAYMENTS)


def test_counts_skip_missing_values_and_null_keys_but_include_duplicates(history):
    assert rows(aggregates.group_size(history, "key", "n")) == [(1, 4), (2, 1)]
    assert rows(aggregates.group_count(history, "key", ["id", "amount"])) == [
        (1, 3, 3),
        (2, 1, 0),
    ]


def test_means_skip_missing_values_and_treat_booleans_as_numeric(history):
    flagged_df = history.selectExpr("*", "kind = 'A' AS flag")
    assert rows(aggregates.group_mean(flagged_df, "key", ["id"])) == [
        (1, 2.0, 2 / 3),
        (2, None, 0.0),
    ]


def test_shares_cover_all_categories_and_count_nulls_in_denominator(history):
    assert rows(aggregates.category_shares(history, "key", "kind")) == [
        *[(1, "A", 0.5), (1, "B", 0.25), (1, "C", 0.0)],
        *[(2, "A", 0.0), (2, "B", 1.0), (2, "C", 0.0)],
    ]


def test_group_count_is_attached_to_every_row(history):
    counted_df = aggregates.attach_group_count(history, "key", "id", "n").select(
        "key", "n"
    )
    assert rows(counted_df) == [(1, 3)] * 4 + [(2, 1), (None, None)]


def test_rollup_matches_sequential_one_hot_count_and_mean(history):
    fused = Rollup("key", "id", "n", prefix="p_").apply(history.repartition(3))
    counted_df = aggregates.attach_group_count(one_hot(history).rows, "key", "id", "n")
    expected_df = prefix_columns(
        aggregates.group_mean(counted_df, "key", ["id"]), "p_", ["key"]
    )
    assert_same_table(fused.rows, expected_df)
    assert [f.kind for f in fused.features] == [
        "measure",
        "share",
        "share",
        "share",
        "count",
    ]


def test_incremental_rollup_matches_full_rebuild_for_changed_keys(table):
    rollup = Rollup("key", "id", "n", stems={})
    new_rows = [(2, 14, None, 3.0), (3, 15, None, math.nan), (None, 16, None, 1.0)]
    stored = rollup.apply(table(HISTORY_SCHEMA, *PAYMENTS), keep_totals=True)
    rebuilt = rollup.apply(
        table(HISTORY_SCHEMA, *PAYMENTS, *new_rows), keep_totals=True
    )
    incremental = rollup.extend(stored.rows, table(HISTORY_SCHEMA, *new_rows))
    assert_same_table(incremental.rows, rebuilt.rows.filter("key != 1"))


def test_credits_are_weighted_equally_regardless_of_month_count(table):
    tables = {
        "bureau": table(
            """sk_id_curr bigint, sk_id_bureau bigint, credit_active string,
               credit_currency string, credit_type string, debt double""",
            (1, 10, "Open", None, None, 100.0),
            (1, 11, "Closed", None, None, None),
            (1, 12, "Closed", None, None, 300.0),
            (2, 20, "Open", None, None, 50.0),
        ),
        "bureau_balance": table(
            "sk_id_bureau bigint, months_balance bigint, status string",
            *[(10, 0, "C"), (10, -1, "C"), (10, -2, "X"), (10, None, None)],
            *[(11, 0, "X"), (99, 0, "C")],
        ),
    }
    features = roll_up_history(tables, "bureau")
    assert features.rows.columns == [
        "sk_id_curr",
        "avg_bureau_debt",
        "avg_bureau_cr_act__Closed",
        "avg_bureau_cr_act__Open",
        "avg_bureau_avg_bureau_bal_bureau_bal_status__C",
        "avg_bureau_avg_bureau_bal_bureau_bal_status__X",
        "avg_bureau_avg_bureau_bal_bureau_bal_count",
        "avg_bureau_count_bureau_per_curr",
    ]
    assert rows(features.rows) == [
        (1, 200.0, 2 / 3, 1 / 3, 0.25, 0.625, 2.0, 3.0),
        (2, 50.0, 0.0, 1.0, None, None, None, 1.0),
    ]


def test_rollup_handles_high_cardinality_column(spark):
    input_df = spark.range(1200).selectExpr(
        "id % 2 AS key", "id", "string(id % 600) AS kind"
    )
    shares_df = (
        Rollup("key", "id", "n").apply(input_df).long("key").filter("feature != 'n'")
    )
    assert rows(shares_df.groupBy("key", "value").count()) == [
        (key, share, 300) for key in (0, 1) for share in (0.0, 2 / 600)
    ]


def test_grouped_counts_match_conditional_aggregation(history, monkeypatch):
    rollup = Rollup("key", "id", "n")
    categories = {"kind": ["A", "Absent", "C"]}
    conditional = rollup.apply(history, categories, keep_totals=True)
    monkeypatch.setattr(rollups, "MAX_COMPARED_VALUES", 0)
    grouped = rollup.apply(history, categories, keep_totals=True)
    assert "Expand" in get_query_plan(grouped.rows) and "Expand" not in get_query_plan(
        conditional.rows
    )
    assert_same_table(grouped.rows, conditional.rows)


def test_no_shuffle_between_partial_and_final_list_aggregation(history, monkeypatch):
    monkeypatch.setattr(rollups, "MAX_COMPARED_VALUES", 0)
    plan_tree = get_query_plan(Rollup("key", "id", "n").apply(history).rows).split(
        "\n\n"
    )[0]
    _, plan_between_aggregates, _ = plan_tree.split("ObjectHashAggregate")
    assert "Exchange" not in plan_between_aggregates


def test_numeric_categorical_column_is_not_averaged(table):
    balances_df = table("key int, id int, status tinyint", (1, 1, 0), (1, 2, 5))
    features = Rollup("key", "id", "n", stems={"status": "is_"}).apply(balances_df)
    assert (features.columns, rows(features.rows)) == (
        ["is_0", "is_5", "n"],
        [(1, 0.5, 0.5, 2)],
    )
