"""Feature drift between training and new data, measured by the population stability index (PSI)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.features import FeatureTable
from loanloom.operators.frames import aggregate
from loanloom.operators.ranking import with_exclusive_cumsum
from loanloom.workspace import materialize

N_QUANTILES = 10
# Relative tolerance at bin edges, so that rounding errors don't split tied values across bins.
EDGE_TOLERANCE = 1e-9
# Pseudocount added to every bin to keep the logarithm finite for empty bins.
SMOOTHING = 0.5


def bin_features(feature_table: FeatureTable, is_new_column: str) -> DataFrame:
    """Return the edges, ``n_train`` and ``n_new`` per feature ``position`` and non-empty ``bin``.

    Null and each category code get their own bin. Other values are binned at the exact deciles of
    the training rows, which are those where ``is_new_column`` is false.
    """
    count_exprs = (
        f"count_if(NOT {is_new_column}) AS n_train",
        f"count_if({is_new_column}) AS n_new",
    )
    counts_df = materialize(
        aggregate(
            feature_table.cells(is_new_column), ["position", "value"], *count_exprs
        ),
        "values",
    )
    code_positions = [
        position
        for position, feature in enumerate(feature_table.features)
        if feature.kind == "code"
    ]
    is_code = F.col("position").isin(code_positions)
    edges_df = _compute_bin_edges(
        counts_df.filter(~is_code).filter("value IS NOT NULL AND n_train > 0")
    )
    edges_below_expr = f"filter(edges, edge -> value - edge > {EDGE_TOLERANCE} * greatest(1, abs(edge)))"
    bin_expr = F.when(is_code | F.isnull("value"), F.col("value").cast("bigint"))
    # Safe to broadcast: there is at most one row of edges per feature.
    binned_df = counts_df.join(F.broadcast(edges_df), "position", "left").withColumn(
        "bin",
        bin_expr.otherwise(F.expr(f"coalesce(array_size({edges_below_expr}), 0)")),
    )
    return aggregate(
        binned_df,
        ["position", "bin"],
        "min(get(edges, try_cast(bin AS int) - 1)) AS lower_edge",
        "min(get(edges, try_cast(bin AS int))) AS upper_edge",
        "sum(n_train) AS n_train",
        "sum(n_new) AS n_new",
    )


def compute_psi(bins_df: DataFrame) -> DataFrame:
    """Compute training and new null counts, ``n_bins`` and ``psi`` per feature ``position``.

    ``psi`` is null if either the training data or the new data is empty.
    """
    total_exprs = (
        "count(*) AS n_bins",
        "sum(n_train) AS all_train",
        "sum(n_new) AS all_new",
    )
    share_exprs = (
        f"(n_{dataset} + {SMOOTHING}D) / (all_{dataset} + {SMOOTHING}D * n_bins) AS {alias}"
        for dataset, alias in (("train", "p"), ("new", "q"))
    )
    joined_df = bins_df.join(
        F.broadcast(aggregate(bins_df, ["position"], *total_exprs)), "position"
    )
    return aggregate(
        joined_df.selectExpr("*", *share_exprs),
        ["position"],
        "sum(IF(bin IS NULL, n_train, 0)) AS n_missing_train",
        "sum(IF(bin IS NULL, n_new, 0)) AS n_missing_new",
        "count(*) AS n_bins",
        "sum(IF(all_train > 0 AND all_new > 0, (q - p) * ln(q / p), NULL)) AS psi",
    )


def _compute_bin_edges(counts_df: DataFrame) -> DataFrame:
    """Return ascending ``edges`` per ``position``: the values at ranks ``ceil(k * n / 10)``."""
    ranked_df = with_exclusive_cumsum(
        counts_df, ["position"], "value", F.col("n_train"), "n_before"
    )
    totals_df = aggregate(counts_df, ["position"], "sum(n_train) AS n")
    n_edges_expr = (
        f"least({N_QUANTILES - 1}, (n_before + n_train) * {N_QUANTILES} div n)"
        f" - n_before * {N_QUANTILES} div n"
    )
    edges_df = ranked_df.join(F.broadcast(totals_df), "position").selectExpr(
        "position", f"explode(array_repeat(value, int({n_edges_expr}))) AS edge"
    )
    return aggregate(edges_df, ["position"], "sort_array(collect_list(edge)) AS edges")
