"""Table names, key columns and readers for the lender's input tables.

::

    applicant -< bureau -< bureau_balance
    applicant -< previous_application -< pos_cash, credit_card, installments

Only the columns named here are required. All others are handled according to their data type.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanloom.files import Folder
from loanloom.operators.columns import cast_columns, require_columns
from loanloom.operators.sampling import head_fraction
from loanloom.session import map_concurrently
from loanloom.sources.store import Store
from loanloom.workspace import materialize

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, CREDIT_ID, LOAN_ID)
LABEL = "target"
MONTH = "months_balance"
# Row position in the source export. Unique, non-null and not used as a feature.
FILE_POSITION = "file_pos"

# Applicants whose outcome is known: 1 defaulted, 0 repaid.
IS_LABELLED = f"{LABEL} IN (0, 1)"

TRAINING_APPLICANTS = "application_train"
SCORING_APPLICANTS = "application_test"
SUBMISSION = "sample_submission"
LOAN_HISTORY_TABLES = ("pos_cash", "credit_card", "installments")
APPLICANT_HISTORY_TABLES = ("bureau", "previous_application", *LOAN_HISTORY_TABLES)
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    *LOAN_HISTORY_TABLES,
)
LOAN_TABLES = (TRAINING_APPLICANTS, *HISTORY_TABLES)
EXPORTED_TABLES = (*LOAN_TABLES, SCORING_APPLICANTS, SUBMISSION)

REQUIRED_COLUMNS = {
    TRAINING_APPLICANTS: (APPLICANT_ID, FILE_POSITION, LABEL),
    SCORING_APPLICANTS: (APPLICANT_ID,),
    SUBMISSION: (APPLICANT_ID,),
    "bureau": (
        CREDIT_ID,
        APPLICANT_ID,
        "credit_active",
        "credit_currency",
        "credit_type",
    ),
    "bureau_balance": (CREDIT_ID, MONTH, "status"),
    "previous_application": (LOAN_ID, APPLICANT_ID),
    "pos_cash": (LOAN_ID, APPLICANT_ID, MONTH, "name_contract_status"),
    "credit_card": (LOAN_ID, APPLICANT_ID, MONTH, "name_contract_status"),
    "installments": (LOAN_ID, APPLICANT_ID),
    "csv_files": ("file_id", "feed", "received_at", "content"),
}

Tables = dict[str, DataFrame]


def validate_table(name: str, df: DataFrame) -> DataFrame:
    """Validate and normalize a table's schema, raising an error if a required column is missing.

    Required columns are matched case-insensitively and lowercased. Downcast ID columns are cast
    back to bigint so that their type is consistent across tables and rows that arrive later.
    """
    required = REQUIRED_COLUMNS.get(name, ())
    columns = [c.lower() if c.lower() in required else c for c in df.columns]
    if columns != df.columns:
        df = df.toDF(*columns)
    require_columns(df, required, f"the table {name}")
    downcast_ids = [
        c
        for c, data_type in df.dtypes
        if c in ID_COLUMNS and data_type in ("tinyint", "smallint", "int")
    ]
    return (
        cast_columns(df, dict.fromkeys(downcast_ids, "bigint")) if downcast_ids else df
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or folder), falling back to the store in ``input_dir``."""
    folder = Folder(spark, input_dir)
    filename = f"{name}.parquet"
    if folder.exists(filename):
        return validate_table(name, spark.read.parquet(folder.path(filename)))
    return validate_table(name, Store(spark, input_dir).read(name))


def read_tables(
    spark: SparkSession, input_dir: str, names: Iterable[str] = LOAN_TABLES
) -> Tables:
    """Read and validate several tables up front so that jobs fail fast."""
    return map_concurrently(
        spark, names, lambda name: read_table(spark, input_dir, name)
    )


def read_head_samples(spark: SparkSession, input_dir: str, fraction: float) -> Tables:
    """Read the first ``fraction`` of rows from each loan table independently.

    The samples are materialized so that later passes don't rescan the full tables.
    """
    full_tables = read_tables(spark, input_dir)

    def sample_table(name: str) -> DataFrame:
        return materialize(
            head_fraction(full_tables[name], FILE_POSITION, fraction), name
        )

    return (
        full_tables
        if fraction == 1
        else map_concurrently(spark, full_tables, sample_table)
    )


def get_table_fingerprints(
    spark: SparkSession, input_dir: str, names: Iterable[str] = LOAN_TABLES
) -> dict[str, str]:
    """Return a fingerprint for each table that changes whenever its files change."""
    folder = Folder(spark, input_dir)
    stored_paths = Store(spark, input_dir).paths()

    def get_fingerprint(name: str) -> str:
        filename = f"{name}.parquet"
        return (
            folder.stamp(filename)
            if folder.exists(filename)
            else " ".join(stored_paths.get(name, ()))
        )

    return map_concurrently(spark, names, get_fingerprint)
