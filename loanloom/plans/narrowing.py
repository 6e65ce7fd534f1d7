"""Jobs that store tables with downcast numeric types and measure the precision loss."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from loanloom.functions.missing import is_floating, is_integer
from loanloom.functions.precision import narrowed
from loanloom.jobs import job
from loanloom.operators.columns import cast_columns
from loanloom.operators.compaction import (
    downcast_table,
    downcast_columns,
    compute_rounding_errors,
)
from loanloom.operators.frames import create_local_dataframe, union_with_source
from loanloom.operators.profiling import column_ranges
from loanloom.session import map_concurrently
from loanloom.sources.store import Store
from loanloom.sources.tables import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    FILE_POSITION,
    TRAINING_APPLICANTS,
    read_table,
    read_tables,
)


def _store_downcast_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    should_downcast: Callable[[StructField], bool],
) -> DataFrame:
    """Stores each loan table with the selected columns downcast, and returns their ranges."""
    tables = read_tables(spark, input_dir)
    store = Store(spark, output_dir)

    def store_table(name: str) -> DataFrame:
        df = tables[name]
        excluded_columns = [
            field.name for field in df.schema if not should_downcast(field)
        ]
        profile = column_ranges(df, skip=[FILE_POSITION, *excluded_columns])
        ranges = profile.collect()
        store.write(
            name,
            downcast_columns(df, {row.column_name: row.narrowest for row in ranges}),
        )
        return create_local_dataframe(spark, ranges, profile.schema)

    with store:
        return union_with_source(map_concurrently(spark, tables, store_table))


@job
def narrow_integers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stores every integer column in the smallest type that strictly contains its range.

    This is lossless. Returns one row per table and integer column, with its range and new type.
    """
    return _store_downcast_tables(spark, input_dir, output_dir, is_integer).selectExpr(
        "table_name",
        "column_name",
        "min_int AS min_value",
        "max_int AS max_value",
        "narrowest AS stored_type",
    )


@job
def narrow_floats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stores every floating-point column at half, single or double precision, based on its range.

    Half- and single-precision columns are stored as 32-bit floats. Returns one row per table and
    floating-point column, with its precision and rounded range.
    """

    def round_bound_sql(bound: str) -> str:
        # Rounding is monotonic, so the min and max of the stored values need no second scan.
        cases = (
            f"WHEN '{precision}' THEN double({narrowed(bound, precision)})"
            for precision in ("half", "single")
        )
        return f"CASE narrowest {' '.join(cases)} ELSE {bound} END"

    return _store_downcast_tables(spark, input_dir, output_dir, is_floating).selectExpr(
        "table_name",
        "column_name",
        "narrowest AS precision_class",
        f"{round_bound_sql('min_double')} AS min_value",
        f"{round_bound_sql('max_double')} AS max_value",
    )


@job
def compact_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = TRAINING_APPLICANTS,
) -> DataFrame:
    """Downcasts a table to its narrowest numeric types and stores it.

    Returns the stored values cast back to the original types, for comparison with the input.
    """
    original = read_table(spark, input_dir, table)
    with Store(spark, output_dir) as store:
        stored = store.write(table, downcast_table(original, skip=[FILE_POSITION]))
        store.note(stored_types=dict(stored.dtypes))
    return cast_columns(stored, dict(original.dtypes))


@job
def compaction_error(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures the rounding error from downcasting, for values and for per-applicant means.

    Run it before deciding to build features from downcast tables. Returns one row per history table
    and floating-point column.
    """
    tables = read_tables(spark, input_dir, APPLICANT_HISTORY_TABLES)
    errors = map_concurrently(
        spark, tables, lambda name: compute_rounding_errors(tables[name], APPLICANT_ID)
    )
    return union_with_source(errors)
