"""Parent-child joins, feature joins, semi joins and anti joins."""

from collections.abc import Collection, Iterable
from itertools import chain

from pyspark.sql import DataFrame

from loanloom.functions.naming import require_unique_names
from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import select_columns, require_columns
from loanloom.operators.skew import fan_out_join

# Left and right suffixes for column names that appear on both sides of a join.
DEFAULT_SUFFIXES = ("_x", "_y")


def suffix_conflicting_columns(
    df: DataFrame, other_columns: Collection[str], suffix: str, key: str
) -> DataFrame:
    """Append a suffix to each non-key column that is also in ``other_columns``, ignoring case."""
    conflicting_names = {name.lower() for name in other_columns} - {key.lower()}
    return df.toDF(
        *(c + suffix if c.lower() in conflicting_names else c for c in df.columns)
    )


def join_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    suffixes: tuple[str, str] = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Left join a parent table to its child table, using null-safe key equality.

    The join key appears once; other columns found on both sides get that side's suffix. One of
    the suffixes may be empty. Hot keys are spread across tasks to mitigate skew.
    """
    require_columns(parent_df, [key], "the parent table")
    require_columns(child_df, [key], "the child table")
    left_df = suffix_conflicting_columns(parent_df, child_df.columns, suffixes[0], key)
    right_df = suffix_conflicting_columns(child_df, parent_df.columns, suffixes[1], key)
    output_columns = [*left_df.columns, *right_df.columns]
    output_columns.remove(key)
    require_unique_names(output_columns, f"a join with the suffixes {suffixes}")
    return fan_out_join(left_df, [right_df], key, match_null_keys=True)


def join_features(
    parent_df: DataFrame, feature_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join feature tables onto a parent table. All inputs must have one row per key.

    Unmatched parent rows get null features. All the joins share the same partitioning.
    """
    for feature_df in feature_dfs:
        feature_columns = [column for column in feature_df.columns if column != key]
        require_unique_names(
            [*parent_df.columns, *feature_columns], "attaching the features"
        )
        parent_df = parent_df.join(feature_df, key, "left")
    return parent_df


def join_wide_features(
    parent_df: DataFrame, feature_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Join like ``join_features``, optimized for wide tables. The key is the first output column.

    Each join copies rows column by column, so every input is packed into one struct, which is
    copied as a block. Large feature tables need the parent shuffled by key anyway; when they are
    small enough to broadcast, the repartition distributes the wide rows across tasks.
    """
    dfs = [parent_df, *feature_dfs]
    non_key_columns = [[column for column in df.columns if column != key] for df in dfs]
    require_unique_names([key, *chain(*non_key_columns)], "attaching the features")
    packed_parent_df, *packed_feature_dfs = (
        df.selectExpr(
            quoted(key), f"struct({', '.join(map(quoted, columns))}) AS _side{index}"
        )
        for index, (df, columns) in enumerate(zip(dfs, non_key_columns))
    )
    joined_df = join_features(
        packed_parent_df.repartition(quoted(key)), packed_feature_dfs, key
    )
    return joined_df.selectExpr(
        quoted(key), *(f"_side{index}.*" for index in range(len(dfs)))
    )


def semi_join(df: DataFrame, keys_df: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows whose join key is in ``keys_df``, preserving column order.

    Spark broadcasts a small ``keys_df``. Otherwise, adaptive query execution splits the skewed
    partitions of ``df``.
    """
    return select_columns(
        df.join(select_columns(keys_df, join_keys), [*join_keys], "left_semi"),
        df.columns,
    )


def anti_join(df: DataFrame, keys_df: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows whose join key is not in ``keys_df``, preserving column order."""
    return select_columns(
        df.join(select_columns(keys_df, join_keys), [*join_keys], "left_anti"),
        df.columns,
    )
