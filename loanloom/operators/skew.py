"""Skew-aware left joins that salt hot keys.

Adaptive query execution cannot handle skew on the right side of a left join, in a join next to an
aggregation, or from a key that is small in every input but huge in the output. These joins count
rows per key first and spread each hot key over a grid (Afrati and Ullman, 2010): every side is
split into salt buckets along its own axis, and each cell joins one bucket from each side. Other
keys use a single cell. The result is identical to that of an unsalted join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from loanloom.functions.sql_text import quoted
from loanloom.operators.frames import aggregate, create_local_dataframe, union_all
from loanloom.session import task_count

# A key with fewer output rows than this is not worth salting.
MIN_HOT_ROWS = 50_000
# A key is hot above 1/4 of an average task's rows, so there are at most 4 hot keys per task.
HOT_KEYS_PER_TASK = 4
# Size cells at 1/16 of an average task so load stays balanced when several hash to one partition.
CELLS_PER_TASK = 16
# Target output rows per task for a fan-out join, subject to the MAX_JOIN_TASKS cap.
JOINED_ROWS_PER_TASK = 2_000_000
MAX_JOIN_TASKS = 100_000
# Maximum number of rows per array in a nested join.
MAX_NESTED_ROWS = 64
# Name prefix of the columns that hold a source table's row IDs.
ROW_ID = "file_pos"


@dataclass(frozen=True)
class JoinEstimate:
    """Estimated join size and the per-side salt factors for each hot key."""

    input_rows: float
    joined_rows: float
    null_keys_meet: bool
    hot_keys: list[tuple[Any, list[int]]]


def count_rows_per_key(
    tables: Mapping[str, DataFrame], key: str, weights: Mapping[str, str] | None = None
) -> DataFrame:
    """Count rows per key, including null, with one count column named after each table.

    ``weights`` optionally maps a table name to a SQL expression for its row weight. Requires one
    pre-aggregated shuffle of the key column, regardless of the number of tables.
    """
    keys_df = union_all(
        table.selectExpr(
            quoted(key), f"{side} AS _side", f"{(weights or {}).get(name, 1)} AS _n"
        )
        for side, (name, table) in enumerate(tables.items())
    )
    count_exprs = (
        f"sum(IF(_side = {i}, _n, 0)) AS {quoted(name)}"
        for i, name in enumerate(tables)
    )
    return aggregate(keys_df, [key], *count_exprs)


def fan_out_join(
    parent: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    match_null_keys: bool = False,
    estimate: JoinEstimate | None = None,
    nested: bool = False,
) -> DataFrame:
    """Left-join each child to the parent in order. Any side may have duplicate keys.

    Without an ``estimate``, each side is scanned an extra time to count its keys. Hot keys are
    salted by row ID; a side without row IDs hashes all its columns, so prune them beforehand.

    With ``nested``, each child becomes one column holding a bounded array of its rows, or null.
    Parent rows then repeat per combination of a key's arrays instead of its child rows.
    """
    estimate = estimate or estimate_join([parent, *children], key, match_null_keys)
    return _salted_join(parent, children, key, estimate, nested)


def lookup_join(
    table: DataFrame,
    lookup_df: DataFrame,
    key: str,
    estimate: JoinEstimate | None = None,
) -> DataFrame:
    """Left-join a lookup table that has at most one row per key.

    Only the left side's keys are counted, so ``estimate`` can be computed before the lookup exists.
    """
    return _salted_join(
        table, [lookup_df], key, estimate or estimate_join([table], key)
    )


def estimate_join(
    sides: Sequence[DataFrame], key: str, match_null_keys: bool = False
) -> JoinEstimate:
    """Estimate a left join's size and detect its hot keys in one job over the key columns."""
    key_dfs = {
        f"n{i}": df.selectExpr(f"{quoted(key)} AS key") for i, df in enumerate(sides)
    }
    return estimate_join_from_counts(
        count_rows_per_key(key_dfs, "key"), match_null_keys
    )


def estimate_join_from_counts(
    counts_df: DataFrame, match_null_keys: bool = False
) -> JoinEstimate:
    """Estimate a left join from a key column followed by each side's row count, parent first."""
    count_cols = [f"n{side}" for side in range(len(counts_df.columns) - 1)]
    counts_df = counts_df.toDF("key", *count_cols)
    if not match_null_keys:
        child_count_exprs = (
            f"IF(key IS NULL, 0, {name}) AS {name}" for name in count_cols[1:]
        )
        counts_df = counts_df.selectExpr("key", "n0", *child_count_exprs)
    n_input = " + ".join(count_cols)
    n_joined = " * ".join(
        ["double(n0)", *(f"greatest({name}, 1)" for name in count_cols[1:])]
    )
    num_tasks = task_count(counts_df.sparkSession)
    size_stats = (
        counts_df.selectExpr(
            "*", f"IF({n_joined} > {MIN_HOT_ROWS}, struct(*), NULL) AS large"
        )
        .rollup("large")
        .agg(
            F.expr("grouping(large) = 1 AS is_total"),
            F.expr(f"sum({n_input}) AS n_input"),
            F.expr(f"sum({n_joined}) AS n_joined"),
            F.expr(
                f"bool_or(key IS NULL AND n0 > 0 AND {n_input} > n0) AS null_keys_meet"
            ),
        )
        .filter("is_total OR large IS NOT NULL")
        .orderBy(F.desc("is_total"), F.desc("n_joined"))
        .take(1 + num_tasks * HOT_KEYS_PER_TASK)
    )
    if not size_stats:
        return JoinEstimate(0, 0, False, [])
    total, *largest_keys = size_stats
    num_partitions = _choose_partition_count(
        counts_df.sparkSession, total.n_input, total.n_joined
    )
    rows_per_task = total.n_joined / (num_partitions or num_tasks)
    hot_keys = [
        (
            row.large.key,
            _compute_salt_factors(
                row.large[1:], CELLS_PER_TASK * row.n_joined / rows_per_task
            ),
        )
        for row in largest_keys
        if row.n_joined > rows_per_task / HOT_KEYS_PER_TASK
    ]
    return JoinEstimate(total.n_input, total.n_joined, total.null_keys_meet, hot_keys)


def _choose_partition_count(
    spark: SparkSession, input_rows: float, joined_rows: float
) -> int | None:
    """Return a partition count for a large fan-out join, or None to leave the choice to Spark.

    Spark sizes partitions by input alone, which does not account for the fan-out.
    """
    if joined_rows <= max(2 * input_rows, MIN_HOT_ROWS):
        return None
    num_waves = math.ceil(joined_rows / JOINED_ROWS_PER_TASK / task_count(spark))
    return min(num_waves * task_count(spark), MAX_JOIN_TASKS)


def _compute_salt_factors(row_counts: Sequence[int], target_cells: float) -> list[int]:
    """Return the number of salt buckets per side for one hot key.

    To minimize replication, split the side with the largest buckets until the grid is big enough.
    """
    salt_factors = [1] * len(row_counts)
    while math.prod(salt_factors) < target_cells:
        side = max(
            range(len(row_counts)), key=lambda i: row_counts[i] / salt_factors[i]
        )
        if row_counts[side] <= salt_factors[side]:
            break
        salt_factors[side] *= 2
    return salt_factors


def _salted_join(
    parent: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    estimate: JoinEstimate,
    nested: bool = False,
) -> DataFrame:
    """Left-join the children to the parent, salting any hot keys.

    Side ``i`` is shuffled as ``key{i}``, ``cell{i}`` and a struct ``row{i}``, copied as a block.
    """
    spark = parent.sparkSession
    axes = range(1 + len(children))
    sides = [
        _pack_into_struct(df, key, axis) for axis, df in enumerate([parent, *children])
    ]
    if estimate.hot_keys:
        schema = StructType().add("hot_key", parent.schema[key].dataType)
        hot_keys_df = create_local_dataframe(
            spark, estimate.hot_keys, schema.add("grid", ArrayType(IntegerType()))
        )
        sides = [
            _salt_and_replicate(df, hot_keys_df, axis, axes)
            for axis, df in enumerate(sides)
        ]
    join_keys = ["key", "cell"] if estimate.hot_keys else ["key"]

    if num_partitions := _choose_partition_count(
        spark, estimate.input_rows, estimate.joined_rows
    ):
        for axis in axes if nested else axes[:1]:
            sides[axis] = sides[axis].repartition(
                num_partitions, *(f"{name}{axis}" for name in join_keys)
            )
    if nested:
        sides[1:] = (
            _collect_into_lists(sides[axis], join_keys, axis) for axis in axes[1:]
        )
    joined_df = sides[0]
    equality_op = "<=>" if estimate.null_keys_meet else "="
    for axis in axes[1:]:
        join_condition = " AND ".join(
            f"{name}0 {equality_op} {name}{axis}" for name in join_keys
        )
        joined_df = joined_df.join(sides[axis], F.expr(join_condition), "left")
        if estimate.hot_keys:
            # A salted child has rows for the key, so an empty bucket must not emit a null match.
            joined_df = joined_df.filter(f"cell{axis} IS NOT NULL OR slices{axis} = 1")
    parent_exprs = (
        f"key0 AS {quoted(c)}" if c == key else f"row0.{quoted(c)}"
        for c in parent.columns
    )
    return joined_df.selectExpr(
        *parent_exprs, *(f"row{axis}{'' if nested else '.*'}" for axis in axes[1:])
    )


def _collect_into_lists(
    df: DataFrame, join_keys: Sequence[str], axis: int
) -> DataFrame:
    """Collect the rows of each key and cell into bounded arrays, reusing the join's shuffle."""
    key_cols = [f"{name}{axis}" for name in join_keys]
    row_index = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {key_cols[0]}) - 1"
    chunked_df = df.selectExpr("*", f"({row_index}) div {MAX_NESTED_ROWS} AS list_no")
    nested_df = aggregate(
        chunked_df, [*key_cols, "list_no"], f"collect_list(row{axis}) AS row{axis}"
    )
    return nested_df.drop("list_no")


def _pack_into_struct(df: DataFrame, key: str, axis: int) -> DataFrame:
    """Pack the non-key columns into a struct.

    The key is excluded because Spark would unpack a struct that has an unused field.
    """
    value_cols = ", ".join(quoted(column) for column in df.columns if column != key)
    return df.selectExpr(
        f"{quoted(key)} AS key{axis}", f"struct({value_cols}) AS row{axis}"
    )


def _salt_and_replicate(
    df: DataFrame, hot_keys_df: DataFrame, axis: int, axes: range
) -> DataFrame:
    """Assign each row a salt bucket and replicate it to every grid cell that uses that bucket.

    A cell ID is a mixed-radix number with one bucket index per side. A row's bucket is a hash of
    its row IDs or, without them, of the row and its partition ID, which spreads duplicates.
    Neither depends on row order, so a retried task assigns the same cells. ``hot_keys_df`` is safe
    to broadcast because its size is bounded by the task count, not the data volume.
    """
    factor_cols = [f"slices{i}" for i in axes]
    stride = f"({' * '.join(['1', *factor_cols[:axis]])})"
    num_replicas = " * ".join([stride, *factor_cols[axis + 1 :]])
    columns = df.schema[f"row{axis}"].dataType.names
    row_ids = [
        f"row{axis}.{quoted(column)}" for column in columns if column.startswith(ROW_ID)
    ]
    salt = f"xxhash64({', '.join(row_ids or [f'row{axis}', 'spark_partition_id()'])})"
    bucket = f"IF({factor_cols[axis]} = 1, 0, pmod({salt}, {factor_cols[axis]}))"
    cell_id = f"copy % {stride} + {stride} * ({bucket} + {factor_cols[axis]} * (copy div {stride}))"
    return (
        df.join(F.broadcast(hot_keys_df), F.expr(f"key{axis} <=> hot_key"), "left")
        .selectExpr(
            "*", *(f"coalesce(get(grid, {i}), 1) AS {factor_cols[i]}" for i in axes)
        )
        .selectExpr("*", f"explode(sequence(0, {num_replicas} - 1)) AS copy")
        .selectExpr(
            *df.columns,
            f"{cell_id} AS cell{axis}",
            *(factor_cols[1:] if axis == 0 else ()),
        )
    )
