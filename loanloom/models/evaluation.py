"""Evaluation metrics for binary classifiers."""

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate

_N_SCORE_BINS = 2**16


def compute_auc(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ROC ``auc`` of ``probability`` against ``label`` for each group.

    AUC is the fraction of (positive, negative) pairs where the positive scores higher, with ties
    counting as half. It is null unless the group has both classes. To avoid generating pairs or
    sorting a whole group in one task, counts are aggregated by score, then compared within narrow
    score bins, and finally across bins.
    """

    def negatives_below(partition_by: str, order_by: str) -> str:
        return f"(sum(negatives) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - negatives)"

    sum_exprs = [
        f"sum({name}) AS {name}" for name in ("positives", "negatives", "wins")
    ]
    score_counts = aggregate(
        predictions,
        [group_col, "probability"],
        "double(count_if(label = 1)) AS positives",
        "double(count_if(label = 0)) AS negatives",
    ).selectExpr("*", f"floor(probability * {_N_SCORE_BINS}) AS band")
    negatives_below_in_bin = negatives_below(f"{group_col}, band", "probability")
    wins_in_bin = f"positives * ({negatives_below_in_bin} + negatives / 2)"
    bin_totals = aggregate(
        score_counts.selectExpr("*", f"{wins_in_bin} AS wins"),
        [group_col, "band"],
        *sum_exprs,
    )
    total_wins = f"wins + positives * {negatives_below(group_col, 'band')} AS wins"
    group_totals = aggregate(
        bin_totals.selectExpr(group_col, "positives", "negatives", total_wins),
        [group_col],
        *sum_exprs,
    )
    return group_totals.selectExpr(
        group_col, "try_divide(wins, positives * negatives) AS auc"
    )
