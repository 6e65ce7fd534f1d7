"""Audits of referential integrity and of new data's compatibility with reference data."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField

from loanloom.functions.missing import nan_to_null_sql
from loanloom.functions.precision import INTEGER_LIMITS
from loanloom.functions.sql_text import number, quoted, record, text
from loanloom.operators.columns import select_columns, get_categorical_columns
from loanloom.operators.frames import aggregate, compute_summary_rows
from loanloom.operators.profiling import column_ranges
from loanloom.operators.skew import count_rows_per_key
from loanloom.operators.vocabulary import unpivot_categoricals

_KEY_INTEGRITY_SCHEMA = """table_name string, key_column string, n_rows bigint, n_null_key bigint,
                  n_orphan_rows bigint, n_orphan_keys bigint, n_childless_parents bigint,
                  max_rows_per_key bigint"""
_COMPATIBILITY_SCHEMA = """column_name string, n_values bigint, n_unseen bigint, stored_type string,
                 n_overflow bigint"""


def total(count_expr: str, condition: str = "true") -> str:
    """Build SQL that sums ``count_expr`` over rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({count_expr}) FILTER (WHERE {condition}), 0)"


def audit_referential_integrity(
    parent_df: DataFrame, child_tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report null keys, orphans, childless parents and the largest group size per child table."""
    counts_df = count_rows_per_key({"_parent": parent_df, **child_tables}, key)
    key_not_null = f"{quoted(key)} IS NOT NULL"
    audit_exprs = [
        record(
            table_name=text(name),
            key_column=text(key),
            n_rows=total(count_column),
            n_null_key=total(count_column, f"NOT {key_not_null}"),
            n_orphan_rows=total(count_column, f"{key_not_null} AND _parent = 0"),
            n_orphan_keys=f"count_if({key_not_null} AND _parent = 0 AND {count_column} > 0)",
            n_childless_parents=f"count_if({key_not_null} AND _parent > 0 AND {count_column} = 0)",
            max_rows_per_key=f"coalesce(max({count_column}) FILTER (WHERE {key_not_null}), 0)",
        )
        for name, count_column in zip(child_tables, map(quoted, child_tables))
    ]
    return compute_summary_rows(counts_df, audit_exprs, _KEY_INTEGRITY_SCHEMA)


def audit_compatibility(
    reference_df: DataFrame, new_df: DataFrame, skip: Collection[str] = ()
) -> DataFrame:
    """Count unseen and overflowing values per column of ``new_df``.

    Unseen values fall outside the range or categories of ``reference_df``. Overflowing values
    don't fit the narrowest integer type inferred from it.
    """
    reference_df = select_columns(
        reference_df, [column for column in new_df.columns if column not in skip]
    )
    numeric_exprs = [
        _numeric_compatibility_sql(
            new_df.schema[reference_range.column_name], reference_range
        )
        for reference_range in column_ranges(reference_df).collect()
    ]
    return compute_summary_rows(
        new_df, numeric_exprs, _COMPATIBILITY_SCHEMA
    ).unionByName(
        _audit_categorical_compatibility(
            reference_df, new_df, get_categorical_columns(reference_df)
        )
    )


def _numeric_compatibility_sql(field: StructField, reference_range: Row) -> str:
    value_expr = nan_to_null_sql(field)

    def count_out_of_range_sql(low: float | None, high: float | None) -> str:
        if low is None:
            return f"count({value_expr})"
        return (
            f"count_if({value_expr} < {number(low)} OR {value_expr} > {number(high)})"
        )

    is_int = reference_range.is_integer
    type_suffix = "int" if is_int else "double"
    return record(
        column_name=text(field.name),
        n_values=f"count({value_expr})",
        n_unseen=count_out_of_range_sql(
            reference_range[f"min_{type_suffix}"], reference_range[f"max_{type_suffix}"]
        ),
        stored_type=text(reference_range.narrowest) if is_int else "NULL",
        n_overflow=(
            count_out_of_range_sql(*INTEGER_LIMITS[reference_range.narrowest])
            if is_int
            else "NULL"
        ),
    )


def _audit_categorical_compatibility(
    reference_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    long_df = unpivot_categoricals(reference_df, columns).selectExpr(
        "*", "false AS is_new"
    )
    long_df = long_df.unionByName(
        unpivot_categoricals(new_df, columns).selectExpr("*", "true AS is_new")
    )
    counts_df = aggregate(
        long_df,
        ["column_name", "value"],
        "count_if(is_new) AS n_new",
        "bool_and(is_new) AS unseen",
    )
    audit_exprs = [
        record(
            column_name=column,
            n_values=total("n_new", f"column_name = {column}"),
            n_unseen=total("n_new", f"column_name = {column} AND unseen"),
            stored_type="NULL",
            n_overflow="NULL",
        )
        for column in map(text, columns)
    ]
    return compute_summary_rows(counts_df, audit_exprs, _COMPATIBILITY_SCHEMA)
