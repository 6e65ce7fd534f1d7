"""Compare sketch estimates against exact statistics computed with pandas."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from loanloom.operators.sketches import find_heavy_hitters
from loanloom.plans import profiles
from loanloom.sources.tables import APPLICANT_HISTORY_TABLES, LOAN_TABLES
from tests.support import data_folder


@pytest.fixture(params=["awkward", "supplied"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else data_folder("sf0.1")


@pytest.fixture
def tables(folder) -> dict[str, pd.DataFrame]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pandas()
        for name in LOAN_TABLES
    }


def test_approx_distinct_counts_are_within_five_percent(spark, folder, tables):
    estimates = profiles.approx_distinct_values(spark, folder).collect()
    assert len(estimates) == sum(len(table.columns) - 1 for table in tables.values())
    for table_name, column, n_values, estimate in estimates:
        values = tables[table_name][column]
        assert n_values == values.count()
        assert estimate == pytest.approx(values.nunique(), rel=0.05)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder, tables):
    estimates = profiles.approx_column_quantiles(spark, folder).collect()
    assert {row.pct for row in estimates} == {1, 25, 50, 75, 99}
    for table_name, column, pct, n_values, estimate in estimates:
        values = tables[table_name][column].dropna().astype(float)
        assert n_values == len(values)
        if n_values == 0:
            assert estimate is None
            continue
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n_values + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n_values - 1


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(
    spark, folder, tables
):
    heavy_hitters = profiles.approx_heavy_keys(spark, folder).collect()
    assert heavy_hitters
    for table_name in APPLICANT_HISTORY_TABLES:
        counts = tables[table_name].sk_id_curr.value_counts()
        n_rows = counts.sum()
        table_hitters = [row for row in heavy_hitters if row.table_name == table_name]
        assert set(counts[counts >= 0.01 * n_rows].index) <= {
            row.sk_id_curr for row in table_hitters
        }
        for row in table_hitters:
            assert (
                row.n_table_rows == n_rows and counts[row.sk_id_curr] >= 0.005 * n_rows
            )
            assert abs(row.approx_rows - counts[row.sk_id_curr]) <= 0.005 * n_rows


def test_heavy_hitter_thresholds_hold_at_high_cardinality(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS key"
    )
    keys_df = spark.range(0, 300_000, numPartitions=7).selectExpr(key_expr)
    assert [row.key for row in find_heavy_hitters(keys_df, "key", 0.01).collect()] == [
        -1
    ]
