"""Row numbers and cumulative sums that scale to arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.workspace import materialize

# Tables up to this many rows use a plain window, which numbers each group in a single task.
MAX_ROWS_PER_WINDOW = 100_000


def with_row_numbers(
    table: DataFrame, group: Sequence[str], sort_columns: Mapping[str, str]
) -> DataFrame:
    """Add zero-based row numbers within each group.

    ``sort_columns`` maps each output column to its sort column, which must be unique per group.
    """
    table = materialize(table, "unnumbered")
    if table.count() <= MAX_ROWS_PER_WINDOW:
        windows = {
            name: Window.partitionBy(*group).orderBy(order_by)
            for name, order_by in sort_columns.items()
        }
        return table.withColumns(
            {name: _exclusive_cumsum(F.lit(1), w) for name, w in windows.items()}
        )
    for name, order_by in sort_columns.items():
        table = with_exclusive_cumsum(table, group, order_by, F.lit(1), name)
    return table


def with_exclusive_cumsum(
    table: DataFrame, group: Sequence[str], order_by: str, value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over a group's preceding rows; ``order_by`` must be unique per group.

    Each range partition is summed independently, then offset by the preceding partitions' totals.
    Spark samples the data to pick range boundaries, so the partitions are materialized before use.
    """
    partitioned_df = table.repartitionByRange(*group, order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_keys = [*group, "_range"]
    offset = _exclusive_cumsum(
        F.col("_total"), Window.partitionBy(*group).orderBy("_range")
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_total"))
        .withColumn("_start", offset)
    )
    cumsum = F.col("_start") + _exclusive_cumsum(
        value, Window.partitionBy(*partition_keys).orderBy(order_by)
    )
    return partitioned_df.join(offsets_df, partition_keys).select(
        *table.columns, cumsum.alias(name)
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value
