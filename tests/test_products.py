"""Test that writing a nested join produces the same rows as the equivalent flat join."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.operators import skew
from loanloom.sources import product_files
from loanloom.sources.store import Store
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_table


@pytest.mark.parametrize("min_hot_rows", [1, skew.MIN_HOT_ROWS])
def test_chunked_arrays_and_hot_keys_preserve_rows(
    spark, table, tmp_path, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    monkeypatch.setattr(skew, "MAX_NESTED_ROWS", 2)
    parent_df = table(
        "`p.q` bigint, k int", (2**63 - 1, 1), (None, 1), (2, 2), (3, 3), (4, None)
    )
    child_dfs = [
        table(
            "k int, t string",
            *((1, text) for text in EDGE_CASE_STRINGS),
            (None, "x"),
            (9, "orphan")
        ),
        table(
            "k int, d double, b boolean", *[(1, math.nan, True)] * 3, (2, None, None)
        ),
    ]
    nested_df = skew.fan_out_join(parent_df, child_dfs, "k", nested=True)
    assert (
        max(
            len(child_rows or ())
            for row in nested_df.collect()
            for child_rows in row[2:]
        )
        <= 2
    )
    stored_df = Store(spark, str(tmp_path / "my output")).write_product(
        "flat", nested_df
    )
    assert_same_table(stored_df, skew.fan_out_join(parent_df, child_dfs, "k"))


def test_empty_product_preserves_columns(spark, table, output):
    nested_df = skew.fan_out_join(
        table("k int, p int"), [table("k int, c string")], "k", nested=True
    )
    stored_df = Store(spark, output).write_product("flat", nested_df)
    assert (stored_df.columns, stored_df.count()) == (["k", "p", "c"], 0)


def test_write_part_limits_row_group_size_and_is_retry_safe(tmp_path, monkeypatch):
    monkeypatch.setattr(product_files, "CELLS_PER_GROUP", 8)
    batch = pa.record_batch({"p": [1, 2], "list": [[{"c": n} for n in range(9)], None]})

    def yield_batch_then_fail():
        yield batch
        raise OSError("stopped by the test")

    part_path = tmp_path / "part-0.parquet"
    with pytest.raises(OSError):
        product_files.write_part(yield_batch_then_fail(), ["p", "c"], part_path)
    assert not part_path.exists()
    for _ in range(2):
        product_files.write_part([batch], ["p", "c"], part_path)
    assert pq.read_table(tmp_path).to_pydict() == {
        "p": [1] * 9 + [2],
        "c": [*range(9), None],
    }
    assert pq.read_metadata(part_path).num_row_groups == 3
