"""Jobs that aggregate the history tables into one row of features per applicant."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import job
from loanloom.operators.aggregates import group_mean, group_size
from loanloom.operators.columns import prefix_columns
from loanloom.operators.features import Feature, FeatureTable
from loanloom.operators.joins import join_features
from loanloom.operators.rollups import Rollup, compute_mean_of_means
from loanloom.operators.skew import lookup_join
from loanloom.operators.vocabulary import Categories
from loanloom.session import run_concurrently
from loanloom.sources.store import Store
from loanloom.sources.tables import (
    APPLICANT_ID,
    CREDIT_ID,
    ID_COLUMNS,
    LOAN_ID,
    LOAN_HISTORY_TABLES,
    MONTH,
    FILE_POSITION,
    Tables,
    read_table,
    read_tables,
)

NON_MEASURE_COLUMNS = (FILE_POSITION, MONTH, *ID_COLUMNS)

# Feature naming per table: the column prefix, count column name and one-hot indicator prefixes.
# Trained models depend on these names.
ROLLUPS = {
    "bureau_balance": Rollup(
        key=CREDIT_ID,
        prefix="avg_bureau_bal_",
        counted=MONTH,
        count_name="bureau_bal_count",
        stems={"status": "bureau_bal_status__"},
        skip=NON_MEASURE_COLUMNS,
    ),
    "bureau": Rollup(
        key=APPLICANT_ID,
        prefix="avg_bureau_",
        counted=CREDIT_ID,
        count_name="count_bureau_per_curr",
        stems={
            "credit_active": "cr_act__",
            "credit_currency": "cr_ccy__",
            "credit_type": "cr_typ__",
        },
        skip=NON_MEASURE_COLUMNS,
    ),
    "previous_application": Rollup(
        key=APPLICANT_ID,
        prefix="avg_prev_app_",
        counted=LOAN_ID,
        count_name="count_prev_per_curr",
        skip=NON_MEASURE_COLUMNS,
    ),
    "pos_cash": Rollup(
        key=APPLICANT_ID,
        prefix="avg_pos_cash_",
        counted=LOAN_ID,
        count_name="count_prev_per_curr",
        stems={"name_contract_status": "pos_cash_name_contract_status__"},
        skip=NON_MEASURE_COLUMNS,
    ),
    "credit_card": Rollup(
        key=APPLICANT_ID,
        prefix="cc_bal_",
        counted=LOAN_ID,
        count_name="count_prev_per_curr",
        stems={"name_contract_status": "cc_bal_name_contract_status__"},
        skip=NON_MEASURE_COLUMNS,
    ),
    "installments": Rollup(
        key=APPLICANT_ID,
        prefix="inst_pay_",
        counted=LOAN_ID,
        count_name="count_prev_per_curr",
        stems={},
        skip=NON_MEASURE_COLUMNS,
    ),
}


def get_feature_table_name(table_name: str) -> str:
    """Return the output table name for a history table's features."""
    return f"{table_name}_features"


def count_months_per_credit(tables: Tables) -> DataFrame:
    """Return each bureau row's IDs and ``n_months``, its monthly balance count (null if none)."""
    month_counts_df = group_size(tables["bureau_balance"], CREDIT_ID, "n_months")
    return lookup_join(
        tables["bureau"].select(APPLICANT_ID, CREDIT_ID), month_counts_df, CREDIT_ID
    )


def roll_up_bureau(
    bureau_df: DataFrame,
    get_credit_features: Callable[[], FeatureTable],
    categories: Categories | None = None,
) -> FeatureTable:
    """Average the bureau columns and the per-credit monthly features for each applicant.

    The two feature sets are aggregated separately, so the wide credit rows are shuffled only once,
    after partial aggregation. Both results are partitioned by applicant and join without a shuffle.
    """
    rollup = ROLLUPS["bureau"]
    bureau_agg, balance_agg = run_concurrently(
        bureau_df.sparkSession,
        lambda: rollup.apply(bureau_df, categories),
        lambda: compute_mean_of_means(
            bureau_df, get_credit_features, CREDIT_ID, APPLICANT_ID, rollup.prefix
        ),
    )
    *means, count = bureau_agg.features
    joined_df = join_features(bureau_agg.rows, [balance_agg.rows], APPLICANT_ID)
    return FeatureTable(joined_df, [*means, *balance_agg.features, count]).keyed_by(
        APPLICANT_ID
    )


def roll_up_history(tables: Tables, table_name: str) -> FeatureTable:
    """Aggregate one history table into features; ``bureau`` also includes ``bureau_balance``."""
    if table_name == "bureau":
        return roll_up_bureau(
            tables["bureau"], lambda: roll_up_history(tables, "bureau_balance")
        )
    return ROLLUPS[table_name].apply(tables[table_name])


def roll_up_loans(tables: Tables) -> FeatureTable:
    """Average statements and payments per loan, then average the loans per applicant."""
    loan_mean_dfs = [
        prefix_columns(
            group_mean(tables[name], LOAN_ID, NON_MEASURE_COLUMNS, "n_rows"),
            f"{name}_",
            [LOAN_ID],
        )
        for name in LOAN_HISTORY_TABLES
    ]
    loans_df = join_features(
        tables["previous_application"].select(LOAN_ID, APPLICANT_ID),
        loan_mean_dfs,
        LOAN_ID,
    )
    means_df = group_mean(loans_df, APPLICANT_ID, skip=[LOAN_ID])
    return FeatureTable(means_df, list(map(Feature.of_column, means_df.columns[1:])))


def _store_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None, table_name: str
) -> DataFrame:
    rollup = ROLLUPS[table_name]
    features = rollup.apply(read_table(spark, input_dir, table_name))
    with Store(spark, output_dir) as store:
        return store.write_features(get_feature_table_name(table_name), features).long(
            rollup.key
        )


def store_payment_features(store: Store, input_dir: str) -> FeatureTable:
    """Write the payment features along with the totals needed for incremental refreshes."""
    payments_df = read_table(store.spark, input_dir, "installments")
    features = ROLLUPS["installments"].apply(payments_df, keep_totals=True)
    return store.write_features(
        get_feature_table_name("installments"), features, bucket_by=APPLICANT_ID
    )


@job
def bureau_balance_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the monthly status proportions and month count for each bureau credit.

    Writes one row per credit; returns one row per credit and feature.
    """
    return _store_rollup(spark, input_dir, output_dir, "bureau_balance")


@job
def bureau_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-applicant means over bureau credits, weighting each credit equally.

    Monthly balances are averaged per credit, then per applicant (a mean of means). Writes one row
    per applicant; returns one row per applicant and feature.
    """
    tables = read_tables(spark, input_dir, ["bureau", "bureau_balance"])
    with Store(spark, output_dir) as store:
        stored_features = store.write_features(
            get_feature_table_name("bureau"), roll_up_history(tables, "bureau")
        )
    return stored_features.long(APPLICANT_ID)


@job
def previous_application_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-applicant means, category proportions and counts of previous applications.

    Columns are selected by data type. Writes one row per applicant; returns one row per applicant
    and feature.
    """
    return _store_rollup(spark, input_dir, output_dir, "previous_application")


@job
def pos_cash_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-applicant means, status proportions and counts of monthly loan statements.

    Writes one row per applicant; returns one row per applicant and feature.
    """
    return _store_rollup(spark, input_dir, output_dir, "pos_cash")


@job
def credit_card_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-applicant means, status proportions and counts of monthly card statements.

    Writes one row per applicant; returns one row per applicant and feature.
    """
    return _store_rollup(spark, input_dir, output_dir, "credit_card")


@job
def installment_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean of each payment measure and the payment count per applicant.

    Missed payments are included. Writes and returns one row per applicant.
    """
    with Store(spark, output_dir) as store:
        return store_payment_features(store, input_dir).wide(APPLICANT_ID)


@job
def previous_loan_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-applicant means over previous loans, weighting each loan equally.

    The other rollups give more weight to loans with longer histories. Here, statements and
    payments are averaged per loan first. Returns one row per applicant and feature.
    """
    tables = read_tables(
        spark, input_dir, ["previous_application", *LOAN_HISTORY_TABLES]
    )
    return roll_up_loans(tables).long(APPLICANT_ID)
