"""The training matrix: one numeric row per applicant, from their application and all history.

A training run writes ``matrix``, with the applicant ID and one column per feature, and
``labels``, with the ID and the target. It also stores its feature recipe for use in scoring.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.files import Folder
from loanloom.jobs import job
from loanloom.operators.columns import split_label
from loanloom.operators.compaction import (
    downcast_table,
    infer_narrowest_types,
    downcast_columns,
)
from loanloom.operators.features import FeatureTable, unpivot_features
from loanloom.operators.joins import join_features
from loanloom.operators.profiling import get_table_shapes
from loanloom.plans.loading import find_exports, read_exports
from loanloom.plans.recipe import open_recipe, store_recipe
from loanloom.session import map_concurrently, task_count, run_concurrently
from loanloom.sources.store import Store
from loanloom.sources.tables import (
    APPLICANT_ID,
    LABEL,
    LOAN_TABLES,
    SCORING_APPLICANTS,
    FILE_POSITION,
    TRAINING_APPLICANTS,
    Tables,
    read_head_samples,
    read_table,
    read_tables,
    get_table_fingerprints,
)

# Default fraction of each table to read in a trial run.
TRIAL_FRACTION = 0.001

# Never downcast these columns, so their types in the matrix and labels don't depend on the data.
_DOWNCAST_EXCLUDED_COLUMNS = (FILE_POSITION, APPLICANT_ID, LABEL)


@job
def training_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Builds and stores the training matrix and its labels; a rerun reuses completed rollups.

    Returns one row per applicant and feature, with the applicant's target.
    """
    tables, fingerprints = run_concurrently(
        spark,
        lambda: read_tables(spark, input_dir),
        lambda: get_table_fingerprints(spark, input_dir),
    )
    with Store(spark, output_dir) as store:
        store_training_run(store, tables, fingerprints)
    return read_unpivoted_matrix(store)


@job
def training_matrix_sampled(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fraction: float = TRIAL_FRACTION,
) -> DataFrame:
    """Builds a trial training matrix from a downcast head sample of each table."""
    samples = read_head_samples(spark, input_dir, fraction)
    tables = map_concurrently(
        spark,
        samples,
        lambda name: downcast_table(samples[name], _DOWNCAST_EXCLUDED_COLUMNS),
    )
    fingerprints = get_table_fingerprints(spark, input_dir)
    fingerprints = {
        name: f"{fingerprint} first {fraction}, narrowed"
        for name, fingerprint in fingerprints.items()
    }
    with Store(spark, output_dir) as store:
        store_training_run(store, tables, fingerprints)
    return read_unpivoted_matrix(store)


@job
def training_matrix_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    schemas: Mapping[str, StructType] | None = None,
    fraction: float = 1.0,
) -> DataFrame:
    """Builds and stores the training matrix from a folder of CSV exports, downcasting them first.

    A table without an entry in ``schemas`` has its schema inferred. Each export is parsed once and
    materialized in the workspace, because ranges, categories and means each need a separate scan.
    """
    folder = Folder(spark, input_dir)
    exports = find_exports(folder, LOAN_TABLES)
    file_fingerprints = map_concurrently(
        spark, exports, lambda name: folder.stamp(exports[name])
    )
    parsed_tables = read_exports(spark, folder, exports, schemas, fraction)
    downcast_types = map_concurrently(
        spark,
        exports,
        lambda name: infer_narrowest_types(
            parsed_tables[name], _DOWNCAST_EXCLUDED_COLUMNS
        ),
    )
    tables = {
        name: downcast_columns(df, downcast_types[name])
        for name, df in parsed_tables.items()
    }
    fingerprints = {
        name: f"{file_fingerprints[name]} first {fraction}, narrowed from {df.dtypes}"
        for name, df in parsed_tables.items()
    }
    with Store(spark, output_dir) as store:
        store_training_run(store, tables, fingerprints)
        store.note(narrowed_types=downcast_types)
    return read_unpivoted_matrix(store)


@job
def scoring_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_dir: str | None = None,
) -> DataFrame:
    """Builds the matrix for new applicants using a training run's label encodings and features.

    ``training_dir`` is that run's output folder. Returns one row per applicant and feature.
    """
    applicants = read_table(spark, input_dir, SCORING_APPLICANTS)
    with Store(spark, output_dir) as store:
        recipe = open_recipe(store, input_dir, training_dir)
        return store.write_features("scoring_matrix", recipe.apply(applicants)).long(
            APPLICANT_ID
        )


def store_training_run(
    store: Store, tables: Tables, fingerprints: Mapping[str, str]
) -> None:
    """Stores the recipe, the matrix and its labels, and reports the shapes of all tables."""

    def store_matrix() -> FeatureTable:
        matrix = store_recipe(store, tables, fingerprints).keyed_by(APPLICANT_ID)
        _, labels = split_label(tables[TRAINING_APPLICANTS], APPLICANT_ID, LABEL)
        run_concurrently(
            store.spark,
            lambda: store.write_features("matrix", matrix, bucket_by=APPLICANT_ID),
            lambda: store.write("labels", labels),
        )
        return matrix

    matrix, shape_rows = run_concurrently(
        store.spark,
        store_matrix,
        lambda: get_table_shapes(tables, skip=[FILE_POSITION]).collect(),
    )
    shapes = {
        name: {"rows": n_rows, "columns": n_columns}
        for name, n_rows, n_columns in shape_rows
    }
    shapes["matrix"] = {
        **shapes[TRAINING_APPLICANTS],
        "columns": len(matrix.rows.columns),
    }
    store.note(shapes=shapes)


def read_unpivoted_matrix(store: Store) -> DataFrame:
    """Returns the stored matrix in long format, with each applicant's target.

    Spark would size the join's partitions by the packed rows, leaving a few very slow tasks to
    unpivot them. Repartitioning the labels sets the parallelism if they are too large to broadcast.
    """
    matrix = store.read_features("matrix")
    labels = store.read("labels").repartition(task_count(store.spark), APPLICANT_ID)
    labelled_matrix = join_features(matrix.packed(APPLICANT_ID), [labels], APPLICANT_ID)
    return unpivot_features(labelled_matrix, matrix.features)
