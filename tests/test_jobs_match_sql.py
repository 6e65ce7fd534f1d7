"""Compare each job that can be expressed in SQL against its reference query."""

import pyarrow as pa
import pytest

from loanloom.jobs import get_all_jobs
from loanloom.plans import (
    audits_sql,
    encodings_sql,
    history_sql,
    matrix_sql,
    narrowing_sql,
    profiles_sql,
    refresh_sql,
    summaries_sql,
)
from tests.support import assert_same_table, run_sql

JOBS = get_all_jobs()

SQL_OF_JOB = {
    "training_matrix": matrix_sql.TRAINING_MATRIX,
    "training_matrix_sampled": matrix_sql.SAMPLED_TRAINING_MATRIX,
    "scoring_matrix": matrix_sql.SCORING_MATRIX,
    "bureau_balance_features": history_sql.BUREAU_BALANCE_FEATURES,
    "bureau_features": history_sql.BUREAU_FEATURES,
    "previous_application_features": history_sql.PREVIOUS_APPLICATION_FEATURES,
    "pos_cash_features": history_sql.POS_CASH_FEATURES,
    "credit_card_features": history_sql.CREDIT_CARD_FEATURES,
    "installment_features": history_sql.INSTALLMENT_FEATURES,
    "previous_loan_features": history_sql.PREVIOUS_LOAN_FEATURES,
    "training_matrix_refresh": refresh_sql.REFRESHED_TRAINING_MATRIX,
    "bureau_upsert": refresh_sql.MERGED_BUREAU,
    "installment_features_refresh": refresh_sql.REFRESHED_PAYMENT_FEATURES,
    "table_shape": profiles_sql.TABLE_SHAPES,
    "column_ranges": profiles_sql.COLUMN_RANGES,
    "column_catalog": profiles_sql.COLUMN_CATALOG,
    "narrow_integers": narrowing_sql.INTEGER_TYPES,
    "narrow_floats": narrowing_sql.FLOAT_PRECISIONS,
    "compact_table": narrowing_sql.COMPACT_APPLICANTS,
    "compaction_error": narrowing_sql.ROUNDING_ERRORS,
    "project_columns": encodings_sql.STATEMENT_MEASURES,
    "select_categoricals": encodings_sql.APPLICATION_CATEGORIES,
    "prefix_columns": encodings_sql.PREFIXED_CARD_STATEMENTS,
    "split_label": encodings_sql.LABELS,
    "category_vocabulary": encodings_sql.VOCABULARIES,
    "one_hot": encodings_sql.STATUS_INDICATORS,
    "one_hot_all": encodings_sql.APPLICATION_INDICATORS,
    "bureau_encoded": encodings_sql.ENCODED_CREDITS,
    "label_encode": encodings_sql.APPLICANT_CODES,
    "class_balance": summaries_sql.CLASS_BALANCE,
    "default_rate_by_category": summaries_sql.DEFAULT_RATE_BY_CATEGORY,
    "group_count": summaries_sql.PAYMENT_COUNTS,
    "group_mean": summaries_sql.CARD_MEANS,
    "category_shares": summaries_sql.OUTCOME_SHARES_BY_CHANNEL,
    "attach_group_count": summaries_sql.PAYMENTS_WITH_COUNT,
    "key_integrity": audits_sql.KEY_INTEGRITY,
    "history_route_mismatch": audits_sql.HISTORY_ROUTE_MISMATCH,
    "history_coverage": audits_sql.HISTORY_COVERAGE,
    "sample_coverage": audits_sql.SAMPLE_COVERAGE,
    "new_applicant_fit": audits_sql.NEW_APPLICANT_FIT,
}
MAIN_JOBS = [
    "training_matrix",
    "training_matrix_refresh",
    "compact_table",
]


@pytest.mark.parametrize("name", SQL_OF_JOB)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_folder, name):
    assert_same_table(
        JOBS[name](spark, awkward_folder), run_sql(awkward_folder, SQL_OF_JOB[name])
    )


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "value": [0.5, float("nan")]},
        {"key": [1, 2], "value": [0.500001, None]},
        {"key": [1, 3], "value": [0.5, None]},
        {"key": [1.0, 2.0], "value": [0.5, None]},
        {"key": [1], "value": [0.5]},
    ],
)
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"key": [2, 1], "value": [None, 0.5]}), pa.table(other)
        )
