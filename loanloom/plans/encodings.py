"""Jobs that select, rename and encode the columns of one table."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import MissingInputError
from loanloom.functions.sql_text import text
from loanloom.jobs import job
from loanloom.operators import columns, encoding
from loanloom.operators.features import Feature, FeatureTable
from loanloom.operators.vocabulary import (
    get_distinct_values,
    fit_label_encoding,
    fit_vocabularies,
)
from loanloom.plans.history import NON_MEASURE_COLUMNS, ROLLUPS
from loanloom.session import run_concurrently
from loanloom.sources.store import Store
from loanloom.sources.tables import (
    APPLICANT_ID,
    CREDIT_ID,
    ID_COLUMNS,
    LABEL,
    LOAN_ID,
    MONTH,
    SCORING_APPLICANTS,
    FILE_POSITION,
    TRAINING_APPLICANTS,
    read_table,
    read_tables,
)


@job
def project_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the ID and measure columns of the monthly loan statements."""
    statements_df = read_table(spark, input_dir, "pos_cash")
    return columns.nan_to_null(
        columns.drop_columns(statements_df, [MONTH, "name_contract_status"])
    )


@job
def select_categoricals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the loan ID and all string-typed columns of the previous applications."""
    applications_df = read_table(spark, input_dir, "previous_application")
    return columns.select_columns(
        applications_df, [LOAN_ID, *columns.get_categorical_columns(applications_df)]
    )


@job
def prefix_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Prefix the non-key columns of the credit card statements in preparation for a join."""
    statements_df = columns.nan_to_null(read_table(spark, input_dir, "credit_card"))
    prefix = ROLLUPS["credit_card"].prefix
    return columns.prefix_columns(
        statements_df, prefix, keys=[FILE_POSITION, LOAN_ID, APPLICANT_ID]
    )


@job
def split_label(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications and their labels as separate tables, and return the labels."""
    applicants_df = read_table(spark, input_dir, TRAINING_APPLICANTS)
    features_df, labels_df = columns.split_label(applicants_df, APPLICANT_ID, LABEL)
    with Store(spark, output_dir) as store:
        run_concurrently(
            spark,
            lambda: store.write("applications", features_df),
            lambda: store.write("labels", labels_df),
        )
    return store.read("labels")


@job
def category_vocabulary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the vocabulary of every categorical column.

    Returns one row per table, column and value. ``sorted_index`` is the value's one-hot index, and
    ``first_seen_code`` is its label encoding.
    """
    vocabularies_df = fit_vocabularies(read_tables(spark, input_dir), FILE_POSITION)
    with Store(spark, output_dir) as store:
        return store.write("vocabularies", vocabularies_df)


@job
def one_hot(
    spark: SparkSession,
    input_dir: str,
    table: str = "bureau_balance",
    column: str = "status",
    stem: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """One-hot encode a column, by default the monthly bureau status.

    ``stem`` is the indicator name prefix and defaults to the one used for the table's features.
    ``vocabulary_dir`` is an output directory of ``category_vocabulary``; if given, its categories
    replace the table's own, and unseen values encode as all zeros. Returns one row per input row
    and indicator.
    """
    df = read_table(spark, input_dir, table)
    columns.require_columns(df, [column], f"the table {table}")
    if stem is None:
        prefixes = ROLLUPS[table].stems if table in ROLLUPS else None
        stem = {**encoding.default_indicator_prefixes([column]), **(prefixes or {})}[
            column
        ]
    categories_df = get_distinct_values(df, column)
    if vocabulary_dir:
        source_table = TRAINING_APPLICANTS if table == SCORING_APPLICANTS else table
        predicate = (
            f"table_name = {text(source_table)} AND column_name = {text(column)}"
        )
        categories_df = (
            Store(spark, vocabulary_dir)
            .read("vocabularies")
            .filter(predicate)
            .select("value")
        )
        if categories_df.isEmpty():
            raise MissingInputError(
                f"{vocabulary_dir} holds no values of {source_table}.{column}"
            )
    id_cols = [name for name in (FILE_POSITION, *ID_COLUMNS) if name in df.columns]
    return encoding.one_hot_long(df, id_cols, column, stem, categories_df)


@job
def one_hot_all(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode all categorical columns of the previous applications and write the result.

    Returns one row per application and indicator.
    """
    encoded = encoding.one_hot(read_table(spark, input_dir, "previous_application"))
    with Store(spark, output_dir) as store:
        stored_features = store.write_features("previous_application_encoded", encoded)
    return stored_features.long(LOAN_ID, name="indicator", value_type="tinyint")


@job
def bureau_encoded(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bureau credits with their three categorical columns replaced by indicators.

    Returns one row per bureau row and feature.
    """
    bureau_df = columns.nan_to_null(read_table(spark, input_dir, "bureau"))
    prefixes = ROLLUPS["bureau"].stems
    indicators = encoding.one_hot(bureau_df, prefixes)
    measure_fields = columns.get_measure_fields(
        bureau_df, skip=[*NON_MEASURE_COLUMNS, *prefixes]
    )
    measures = [Feature.of_column(field.name) for field in measure_fields]
    encoded = FeatureTable(
        columns.drop_columns(indicators.rows, prefixes),
        [*measures, *indicators.features],
    )
    with Store(spark, output_dir) as store:
        return store.write_features("bureau_encoded", encoded).long(
            FILE_POSITION, CREDIT_ID, APPLICANT_ID
        )


@job
def label_encode(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the applicants' categorical columns and write the code mapping.

    Codes start at 0 in order of first appearance; nulls map to -1. Returns one row per applicant.
    """
    applicants_df = read_table(spark, input_dir, TRAINING_APPLICANTS)
    with Store(spark, output_dir) as store:
        codes_df = store.write(
            "codes", fit_label_encoding(applicants_df, FILE_POSITION)
        )
    string_cols = columns.get_categorical_columns(applicants_df)
    return encoding.apply_label_encoding(
        columns.select_columns(applicants_df, [APPLICANT_ID, *string_cols]),
        codes_df,
        string_cols,
    )
