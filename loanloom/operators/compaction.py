"""Downcasting of numeric columns to the narrowest types that fit their values."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from loanloom.functions.missing import is_floating, nan_to_null_sql
from loanloom.functions.precision import narrowed
from loanloom.functions.sql_text import quoted, record, text
from loanloom.operators.frames import aggregate, compute_summary_rows
from loanloom.operators.profiling import column_ranges

# Maps each column to an integer type or a floating-point precision (half, single or double).
ColumnTypes = Mapping[str, str]

_ERROR_SCHEMA = """column_name string, precision_class string, n_changed bigint,
                   max_value_error double, max_mean_shift double, avg_mean_shift double"""


def infer_narrowest_types(df: DataFrame, skip: Collection[str] = ()) -> ColumnTypes:
    """Infer the narrowest type for each numeric column from its full range of values."""
    return dict(column_ranges(df, skip).select("column_name", "narrowest").collect())


def downcast_columns(df: DataFrame, column_types: ColumnTypes) -> DataFrame:
    """Downcast columns to the given types. Integer values are preserved and NaN becomes null."""

    def build_downcast_expr(field: StructField) -> str:
        if field.name not in column_types:
            return quoted(field.name)
        return f"{narrowed(nan_to_null_sql(field), column_types[field.name])} AS {quoted(field.name)}"

    return df.selectExpr(*map(build_downcast_expr, df.schema))


def downcast_table(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Downcast numeric columns to their narrowest types, leaving other columns unchanged."""
    return downcast_columns(df, infer_narrowest_types(df, skip))


def compute_rounding_errors(df: DataFrame, key: str) -> DataFrame:
    """Measure the downcasting error in each floating-point column's values and per-key means."""
    float_fields = [field for field in df.schema if is_floating(field)]
    column_types = infer_narrowest_types(
        df, skip=[f.name for f in df.schema if not is_floating(f)]
    )
    group_exprs, summary_exprs = [], []
    for index, field in enumerate(float_fields):
        value_expr = nan_to_null_sql(field)
        error_expr = (
            f"(double({narrowed(value_expr, column_types[field.name])}) - {value_expr})"
        )
        group_exprs += [
            f"count_if({error_expr} != 0) AS changed{index}",
            f"max(abs({error_expr})) AS largest{index}",
            f"IF({quoted(key)} IS NULL, NULL, abs(avg({error_expr}))) AS shift{index}",
        ]
        summary_exprs.append(
            record(
                column_name=text(field.name),
                precision_class=text(column_types[field.name]),
                n_changed=f"coalesce(sum(changed{index}), 0)",
                max_value_error=f"max(largest{index})",
                max_mean_shift=f"max(shift{index})",
                avg_mean_shift=f"avg(shift{index})",
            )
        )
    return compute_summary_rows(
        aggregate(df, [key], *group_exprs), summary_exprs, _ERROR_SCHEMA
    )
