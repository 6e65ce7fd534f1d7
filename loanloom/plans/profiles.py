"""Jobs that profile the input tables and their columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import job
from loanloom.operators import profiling, sketches
from loanloom.operators.frames import aggregate, union_with_source
from loanloom.sources.dictionary import read_dictionary
from loanloom.sources.tables import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    EXPORTED_TABLES,
    ID_COLUMNS,
    LABEL,
    LOAN_TABLES,
    FILE_POSITION,
    read_tables,
)

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)


def _profile_tables(
    spark: SparkSession,
    input_dir: str,
    profile_fn: Callable[[DataFrame], DataFrame],
    table_names: Iterable[str] = LOAN_TABLES,
) -> DataFrame:
    tables = read_tables(spark, input_dir, table_names)
    return union_with_source({name: profile_fn(df) for name, df in tables.items()})


@job
def table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reports the number of rows and columns of every exported table.

    The ordering column ``file_pos`` is not part of the export schema and isn't counted.
    """
    return profiling.get_table_shapes(
        read_tables(spark, input_dir, EXPORTED_TABLES), skip=[FILE_POSITION]
    )


@job
def column_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Computes the minimum, maximum and missing-value count of every numeric column.

    These ranges determine how far a column can be downcast. Returns one row per table and column.
    """
    ranges = _profile_tables(
        spark, input_dir, lambda df: profiling.column_ranges(df, [FILE_POSITION])
    )
    return ranges.drop("is_integer", "narrowest")


@job
def column_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Joins the data dictionary to the schemas to find undocumented columns and stale entries.

    Returns one row per table and column found on either side. An undocumented column has
    ``n_entries`` 0; a stale entry has no ``data_type``. Duplicate entries use the first description.
    """
    join_keys = ["table_name", "column_name"]
    column_stats = _profile_tables(
        spark, input_dir, lambda df: profiling.count_missing_values(df, [FILE_POSITION])
    )
    dictionary_entries = aggregate(
        read_dictionary(spark, input_dir).dropna(subset=join_keys),
        join_keys,
        "count(*) AS n_entries",
        "min_by(description, line_no) AS description",
    )
    return column_stats.join(dictionary_entries, join_keys, "full").fillna(
        0, ["n_entries"]
    )


@job
def approx_distinct_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimates every column's cardinality, to predict one-hot encoding widths and group counts.

    Returns one row per table and column; estimates are well within 5% of the exact count.
    """
    return _profile_tables(
        spark,
        input_dir,
        lambda df: sketches.estimate_distinct_counts(df, [FILE_POSITION]),
    )


@job
def approx_column_quantiles(
    spark: SparkSession, input_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimates five quantiles of every measure, since min and max alone don't identify outliers.

    Returns one row per table, measure and ``pct``, with a value whose rank is within ``rank_error``
    of that percentile.
    """
    excluded_columns = [FILE_POSITION, LABEL, *ID_COLUMNS]
    return _profile_tables(
        spark,
        input_dir,
        lambda df: sketches.estimate_quantiles(
            df, QUANTILE_PERCENTS, rank_error, excluded_columns
        ),
    )


@job
def approx_heavy_keys(
    spark: SparkSession, input_dir: str, share: float = 0.01
) -> DataFrame:
    """Finds the heavy-hitter applicant IDs in each history table, without a shuffle by key.

    These keys cause join skew. Every applicant with at least ``share`` of a table's rows is
    reported, and none with less than half of that.
    """
    return _profile_tables(
        spark,
        input_dir,
        lambda df: sketches.find_heavy_hitters(df, APPLICANT_ID, share),
        APPLICANT_HISTORY_TABLES,
    )
