"""Helpers for comparing results, inspecting query plans and simulating job failures."""

import io
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

# Disable auto-broadcast and partition coalescing so small test tables join like large ones.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order can vary.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_keys]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(f"{name}: {[(a, b) for a, b in pairs if a != b][:5]}")


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return in_order(map(tuple, df.collect()))


def in_order(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.selectExpr("spark_partition_id() AS task", "hash(*)").toArrow()[
        "task"
    ]
    return np.bincount(partition_ids).max() / len(partition_ids)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: object, name: str) -> Iterator[None]:
    """Patch ``owner.name`` to raise a simulated failure and assert that the block fails with it."""
    with mock.patch.object(
        owner, name, side_effect=SimulatedJobFailure("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
