"""Single-pass approximate statistics using mergeable sketches of bounded size."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.missing import nan_to_null_sql
from loanloom.functions.sql_text import number, quoted, record, text
from loanloom.operators.columns import get_measure_fields
from loanloom.operators.frames import aggregate, compute_summary_rows

# 2 ** 14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14


def estimate_distinct_counts(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Return each column's exact ``n_values`` and ``approx_distinct``, ignoring missing values."""

    def build_approx_distinct_expr(value_expr: str) -> str:
        # Hash the values first: the sketch doesn't support doubles and ignores empty strings.
        hash_expr = f"IF({value_expr} IS NULL, NULL, xxhash64({value_expr}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_HLL_BITS}))"

    summary_exprs = [
        record(
            column_name=text(field.name),
            n_values=f"count({nan_to_null_sql(field)})",
            approx_distinct=build_approx_distinct_expr(nan_to_null_sql(field)),
        )
        for field in df.schema
        if field.name not in skip
    ]
    schema = "column_name string, n_values bigint, approx_distinct bigint"
    return compute_summary_rows(df, summary_exprs, schema)


def estimate_quantiles(
    df: DataFrame,
    percentiles: Sequence[int],
    rank_error: float,
    skip: Collection[str] = (),
) -> DataFrame:
    """Estimate each measure's percentiles (``pct``) as observed values, within ``rank_error``."""
    probabilities_sql = ", ".join(
        number(percentile / 100) for percentile in percentiles
    )
    # Request half the allowed error to leave room for the error added by merging many summaries.
    accuracy = math.ceil(2 / rank_error)
    summary_exprs = [
        record(
            column_name=text(field.name),
            n_values=f"count({nan_to_null_sql(field)})",
            picks=f"percentile_approx(double({nan_to_null_sql(field)}), array({probabilities_sql}), {accuracy})",
        )
        for field in get_measure_fields(df, skip)
    ]
    return (
        compute_summary_rows(
            df,
            summary_exprs,
            "column_name string, n_values bigint, picks array<double>",
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (pick, pct)"
        )
        .selectExpr("column_name", "pct", "n_values", "picks[pick] AS value")
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find every key that accounts for at least ``min_share`` of the rows with a non-null key.

    False positives are possible, but never below half of ``min_share``. A frequent-items sketch
    with m counters is off by at most 3.5 / m of the rows. Here that is under a quarter of
    ``min_share``, so a threshold at three quarters satisfies both guarantees.
    """
    n_counters = math.ceil(32 / min_share)
    threshold = 0.75 * min_share
    top_k_df = aggregate(
        df.filter(f"{quoted(key)} IS NOT NULL"),
        [],
        "count(*) AS n_table_rows",
        f"approx_top_k({quoted(key)}, {math.ceil(2 / min_share)}, {n_counters}) AS largest",
    )
    return (
        top_k_df.selectExpr("n_table_rows", "inline(largest)")
        .filter(f"count >= {number(threshold)} * n_table_rows")
        .selectExpr(f"item AS {quoted(key)}", "n_table_rows", "count AS approx_rows")
    )
