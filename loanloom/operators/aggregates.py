"""Grouped counts, means and category shares. Rows with a null key are excluded from all groups."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.missing import nan_to_null_sql
from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import get_measure_fields, require_columns
from loanloom.operators.frames import aggregate
from loanloom.operators.skew import estimate_join_from_counts, lookup_join
from loanloom.operators.vocabulary import get_distinct_values, cross_join_values
from loanloom.workspace import materialize


def aggregate_by_key(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Aggregate to one row per non-null key, with partial aggregation before the shuffle."""
    require_columns(df, [key])
    return aggregate(
        df.filter(f"{nan_to_null_sql(df.schema[key])} IS NOT NULL"), [key], *agg_exprs
    )


def group_size(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Count the rows per key."""
    return aggregate_by_key(df, key, f"count(*) AS {quoted(output_column)}")


def group_count(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-missing values per key, as ``n_<column>``."""
    require_columns(df, columns)
    count_exprs = (
        f"count({nan_to_null_sql(df.schema[c])}) AS {quoted(f'n_{c}')}" for c in columns
    )
    return aggregate_by_key(df, key, *count_exprs)


def group_mean(
    df: DataFrame, key: str, skip: Collection[str] = (), size_column: str | None = None
) -> DataFrame:
    """Average each measure per key, ignoring missing values, and optionally add the group size."""
    agg_exprs = [
        f"avg(double({nan_to_null_sql(field)})) AS {quoted(field.name)}"
        for field in get_measure_fields(df, skip=[key, *skip])
    ]
    if size_column:
        agg_exprs.append(f"count(*) AS {quoted(size_column)}")
    return aggregate_by_key(df, key, *agg_exprs)


def category_shares(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute each category's ``share`` of each key's rows, with 0 for absent combinations.

    Rows where the column is null are included in the denominator.
    """
    require_columns(df, [key, column])
    pairs_df = df.selectExpr(
        f"{quoted(key)} AS key", f"string({quoted(column)}) AS value"
    )
    counts_df = aggregate(pairs_df, ["key", "value"], "count(*) AS n")
    group_sizes_df = aggregate_by_key(counts_df, "key", "sum(n) AS n_rows")
    return (
        cross_join_values(group_sizes_df, get_distinct_values(pairs_df, "value"))
        .join(counts_df, ["key", "value"], "left")
        .selectExpr("key", "value", "coalesce(n, 0) / n_rows")
        .toDF(key, column, "share")
    )


def get_last_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each key's last row by ``order_by``, with partial aggregation before the shuffle."""
    last_row_expr = (
        f"max_by(struct(*), struct({', '.join(map(quoted, order_by))})) AS _last"
    )
    return aggregate_by_key(df, key, last_row_expr).select("_last.*")


def attach_group_count(
    df: DataFrame, key: str, column: str, output_column: str
) -> DataFrame:
    """Add the per-key count of non-missing ``column`` values to each row; null keys get null.

    A window would send the largest group to a single task, so the counts are joined back instead.
    They are materialized to shared storage and also used to detect hot keys.
    """
    require_columns(df, [key, column])
    count_exprs = (
        "count(*) AS _n_rows",
        f"count({nan_to_null_sql(df.schema[column])}) AS {quoted(output_column)}",
    )
    counts_df = materialize(
        aggregate(df, [key], *count_exprs), "counts", outlives_job=True
    )
    join_estimate = estimate_join_from_counts(
        counts_df.selectExpr(quoted(key), "_n_rows")
    )
    lookup_df = counts_df.filter(f"{nan_to_null_sql(df.schema[key])} IS NOT NULL")
    return lookup_join(df, lookup_df.drop("_n_rows"), key, join_estimate)
