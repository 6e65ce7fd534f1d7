"""Summary jobs that compute counts, means and category shares over the loan tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import job
from loanloom.operators import aggregates
from loanloom.operators.columns import get_categorical_columns
from loanloom.operators.frames import aggregate
from loanloom.operators.vocabulary import unpivot_categoricals
from loanloom.sources.tables import (
    APPLICANT_ID,
    ID_COLUMNS,
    IS_LABELLED,
    LABEL,
    LOAN_ID,
    FILE_POSITION,
    TRAINING_APPLICANTS,
    read_table,
)

# Outcome aggregates for a group of applicants. The default rate is null if none is labelled.
OUTCOME_COUNTS = (
    "count(*) AS n_applicants",
    f"count_if({IS_LABELLED}) AS n_labelled",
    f"count_if({LABEL} = 1) AS n_defaults",
    f"try_divide(count_if({LABEL} = 1), count_if({IS_LABELLED})) AS default_rate",
)


@job
def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count applicants per label to show the class imbalance."""
    applicants_df = read_table(spark, input_dir, TRAINING_APPLICANTS)
    return aggregates.group_size(applicants_df, LABEL, "n_applicants")


@job
def default_rate_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the default rate for each value of each categorical applicant column.

    Returns one row per column and value. The rate includes only labelled applicants.
    """
    applicants_df = read_table(spark, input_dir, TRAINING_APPLICANTS)
    unpivoted_df = unpivot_categoricals(
        applicants_df, get_categorical_columns(applicants_df), [LABEL]
    )
    return aggregate(unpivoted_df, ["column_name", "value"], *OUTCOME_COUNTS)


@job
def group_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count payment rows, non-missing payment days and non-missing paid amounts per applicant."""
    payments_df = read_table(spark, input_dir, "installments")
    return aggregates.group_count(
        payments_df, APPLICANT_ID, [LOAN_ID, "days_paid", "amt_paid"]
    )


@job
def group_mean(
    spark: SparkSession, input_dir: str, table: str = "credit_card", key: str = LOAN_ID
) -> DataFrame:
    """Average each measure column per key. Defaults to credit card statements per card."""
    return aggregates.group_mean(
        read_table(spark, input_dir, table), key, skip=[FILE_POSITION, *ID_COLUMNS]
    )


@job
def category_shares(
    spark: SparkSession,
    input_dir: str,
    table: str = "previous_application",
    key: str = "channel",
    column: str = "outcome",
) -> DataFrame:
    """Compute each category's share per key. Defaults to application outcomes per sales channel.

    Returns every combination of key and category, with a share of 0 for those that never occur.
    """
    return aggregates.category_shares(read_table(spark, input_dir, table), key, column)


@job
def attach_group_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the applicant's total payment count to each payment row."""
    payments_df = read_table(spark, input_dir, "installments").select(
        FILE_POSITION, LOAN_ID, APPLICANT_ID
    )
    return aggregates.attach_group_count(
        payments_df, APPLICANT_ID, LOAN_ID, "count_prev_per_curr"
    )
