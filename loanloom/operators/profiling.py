"""Single-pass profiling of table shapes, value ranges and missing values."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from loanloom.functions.missing import is_floating, is_integer, nan_to_null_sql
from loanloom.functions.precision import narrowest_float, narrowest_integer
from loanloom.functions.sql_text import record, text
from loanloom.operators.frames import aggregate, compute_summary_rows, union_with_source

_RANGE_SCHEMA = """column_name string, is_integer boolean, n_values bigint, n_missing bigint,
                   min_int bigint, max_int bigint, min_double double, max_double double"""
_MISSING_COUNT_SCHEMA = (
    "column_name string, data_type string, n_rows bigint, n_missing bigint"
)


def get_table_shapes(
    tables: Mapping[str, DataFrame], skip: Collection[str] = ()
) -> DataFrame:
    """Return ``table_name``, ``n_rows`` and ``n_columns`` per table, excluding skipped columns."""

    def get_shape(df: DataFrame) -> DataFrame:
        n_columns = sum(column not in skip for column in df.columns)
        return aggregate(df, [], "count(*) AS n_rows", f"{n_columns} AS n_columns")

    return union_with_source({name: get_shape(df) for name, df in tables.items()})


def column_ranges(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Compute counts, min, max and the ``narrowest`` type per integer or floating-point column.

    Integer bounds stay integers because a double cannot represent every bigint exactly.
    """
    range_exprs = [
        _column_range_sql(field)
        for field in df.schema
        if (is_integer(field) or is_floating(field)) and field.name not in skip
    ]
    type_expr = f"""IF(is_integer, {narrowest_integer("min_int", "max_int")},
                                   {narrowest_float("min_double", "max_double")})"""
    return compute_summary_rows(df, range_exprs, _RANGE_SCHEMA).selectExpr(
        "*", f"{type_expr} AS narrowest"
    )


def _column_range_sql(field: StructField) -> str:
    value_expr = nan_to_null_sql(field)
    is_int = is_integer(field)
    return record(
        column_name=text(field.name),
        is_integer=str(is_int),
        n_values=f"count({value_expr})",
        n_missing=f"count(*) - count({value_expr})",
        min_int=f"min({value_expr})" if is_int else "NULL",
        max_int=f"max({value_expr})" if is_int else "NULL",
        min_double="NULL" if is_int else f"min({value_expr})",
        max_double="NULL" if is_int else f"max({value_expr})",
    )


def count_missing_values(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Return ``data_type``, ``n_rows`` and ``n_missing`` for each column, regardless of type."""
    summary_exprs = [
        record(
            column_name=text(field.name),
            data_type=text(field.dataType.simpleString()),
            n_rows="count(*)",
            n_missing=f"count(*) - count({nan_to_null_sql(field)})",
        )
        for field in df.schema
        if field.name not in skip
    ]
    return compute_summary_rows(df, summary_exprs, _MISSING_COUNT_SCHEMA)
