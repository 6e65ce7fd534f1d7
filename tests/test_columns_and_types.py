import math

import pytest

from loanloom.errors import MissingInputError, DuplicateColumnError
from loanloom.operators import columns
from loanloom.operators.compaction import (
    downcast_table,
    infer_narrowest_types,
    downcast_columns,
)
from loanloom.operators.profiling import column_ranges, get_table_shapes
from loanloom.plans import narrowing
from loanloom.sources.store import Store
from loanloom.sources.tables import LOAN_TABLES, read_table
from tests.support import assert_same_table, rows


def test_error_lists_unknown_columns(table):
    with pytest.raises(MissingInputError, match="typo, other"):
        columns.drop_columns(table("a int, b int"), ["a", "typo", "other"])


def test_supports_dots_and_backticks_in_column_names(table):
    df = table("id int, `a.b` double, ```c``` string", (1, math.nan, "x"))
    renamed_df = columns.prefix_columns(columns.nan_to_null(df), "p.", keys=["id"])
    assert renamed_df.columns == ["id", "p.a.b", "p.`c`"]
    assert rows(columns.drop_columns(renamed_df, ["id"])) == [(None, "x")]


def test_prefix_columns_rejects_collision_with_key(table):
    with pytest.raises(DuplicateColumnError):
        columns.prefix_columns(table("p_id int, id int"), "p_", keys=["p_id"])


def test_selects_columns_by_type(table):
    df = table("s string, n tinyint, d date, b boolean, m decimal(5,2), t string")
    assert columns.get_categorical_columns(df) == ["s", "t"]
    assert [field.name for field in columns.get_measure_fields(df)] == ["n", "b", "m"]


def test_split_label_keeps_key_in_both_outputs(table):
    features_df, labels_df = columns.split_label(
        table("id int, y int, x int", (1, None, 3)), "id", "y"
    )
    assert (rows(features_df), rows(labels_df)) == ([(1, 3)], [(1, None)])


def test_type_inference_uses_exclusive_bounds(table):
    cases = [
        ("bigint", -127, 126, "tinyint"),
        ("bigint", 0, 127, "smallint"),
        ("bigint", -128, None, "smallint"),
        ("bigint", 0, 32767, "int"),
        ("bigint", 0, 2**31 - 1, "bigint"),
        ("bigint", -(2**63), 2**63 - 1, "bigint"),
        ("bigint", None, None, "bigint"),
        ("double", math.nan, 65503.0, "half"),
        ("double", -65504.0, 0.0, "single"),
        ("double", 0.0, 1e39, "double"),
        ("double", 0.0, math.inf, "double"),
        ("double", math.nan, None, "double"),
    ]
    dtypes, min_values, max_values, expected_types = zip(*cases)
    schema = ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(dtypes))
    assert (
        tuple(infer_narrowest_types(table(schema, min_values, max_values)).values())
        == expected_types
    )


def test_downcast_preserves_integers_and_strings_and_rounds_floats(table):
    input_rows = [
        (2049, 2049.0, " a", True),
        (None, 2051.0, None, None),
        (7, math.nan, "", False),
    ]
    downcast_df = downcast_table(
        table("n bigint, x double, s string, b boolean", *input_rows)
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "smallint",
        "float",
        "string",
        "boolean",
    ]
    assert rows(downcast_df) == [
        (7, None, "", False),
        (2049, 2048.0, " a", True),
        (None, 2052.0, None, None),
    ]


def test_downcast_raises_on_overflow(table):
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        downcast_columns(table("n bigint", (300,)), {"n": "tinyint"}).collect()


def test_profiles_empty_and_string_only_tables(table):
    empty_df = table("n bigint, s string")
    assert rows(column_ranges(empty_df)) == [
        ("n", True, 0, 0, None, None, None, None, "bigint")
    ]
    assert rows(column_ranges(empty_df.select("s"))) == []
    assert rows(get_table_shapes({"t": empty_df}, skip=["n"])) == [("t", 0, 1)]


def test_narrow_integers_preserves_values_and_stores_reported_types(
    spark, awkward_folder, output
):
    report_rows = narrowing.narrow_integers(spark, awkward_folder, output).collect()
    store = Store(spark, output)
    for name in LOAN_TABLES:
        stored_df = store.read(name)
        original_df = read_table(spark, awkward_folder, name)
        types = {
            row.column_name: row.stored_type
            for row in report_rows
            if row.table_name == name
        }
        assert dict(stored_df.dtypes) == dict(original_df.dtypes) | types
        assert_same_table(
            columns.cast_columns(stored_df, dict(original_df.dtypes)), original_df
        )


def test_narrow_floats_reports_stored_min_and_max(spark, awkward_folder, output):
    report_df = narrowing.narrow_floats(spark, awkward_folder, output)
    stored_df = Store(spark, output).read("application_train")
    for row in report_df.filter("table_name = 'application_train'").collect():
        name = row.column_name
        dtype = "double" if row.precision_class == "double" else "float"
        assert dict(stored_df.dtypes)[name] == dtype
        assert rows(stored_df.selectExpr(f"min({name})", f"max({name})")) == [row[-2:]]
