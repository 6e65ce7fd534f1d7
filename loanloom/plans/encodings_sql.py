"""DuckDB reference queries for the jobs that select, rename and encode columns."""

from loanloom.plans.history_sql import BUREAU_PREFIXES, build_indicator_queries
from loanloom.sources.tables_sql import (
    TABLES,
    TEXT,
    get_measure_columns,
    unpivot_numeric_columns,
    unpivot_string_columns,
    union,
    replace_nans_with_null,
)


def _one_hot_long_sql(table: str, id_cols: str, prefixes: dict[str, str]) -> str:
    indicators_sql = union(build_indicator_queries(table, id_cols, prefixes))
    return f"SELECT {id_cols}, name AS indicator, value::TINYINT AS value FROM ({indicators_sql})"


def _code(column: str) -> str:
    rank = f"dense_rank() OVER (ORDER BY {column} IS NULL, first_{column})"
    return f"CASE WHEN {column} IS NULL THEN -1 ELSE {rank} - 1 END AS {column}"


def _first_position_sql(column: str) -> str:
    return f"min(file_pos) OVER (PARTITION BY {column}) AS first_{column}"


_CREDIT_IDS = "file_pos, sk_id_bureau, sk_id_curr"
_CREDIT_FEATURE_QUERIES = [
    unpivot_numeric_columns("bureau", _CREDIT_IDS, get_measure_columns("bureau")),
    *build_indicator_queries("bureau", _CREDIT_IDS, BUREAU_PREFIXES),
]
_CATEGORICAL_VALUES_SQL = union(
    unpivot_string_columns(t, f"'{t}' AS table_name, file_pos", TEXT[t]) for t in TABLES
)

STATEMENT_MEASURES = f"""
    SELECT * EXCLUDE (months_balance, name_contract_status) FROM {replace_nans_with_null("pos_cash")}"""

APPLICATION_CATEGORIES = f"""
    SELECT sk_id_prev, {", ".join(TEXT["previous_application"])} FROM previous_application"""

PREFIXED_CARD_STATEMENTS = rf"""
    SELECT file_pos, sk_id_prev, sk_id_curr,
           COLUMNS(* EXCLUDE (file_pos, sk_id_prev, sk_id_curr)) AS 'cc_bal_\0'
    FROM {replace_nans_with_null("credit_card")}"""

LABELS = "SELECT sk_id_curr, target FROM application_train"

VOCABULARIES = f"""
    SELECT table_name, name AS column_name, value, count(*) AS n_rows,
           rank() OVER (PARTITION BY table_name, name ORDER BY value) - 1 AS sorted_index,
           rank() OVER (PARTITION BY table_name, name ORDER BY min(file_pos)) - 1 AS first_seen_code
    FROM ({_CATEGORICAL_VALUES_SQL}) WHERE value IS NOT NULL GROUP BY table_name, name, value"""

STATUS_INDICATORS = _one_hot_long_sql(
    "bureau_balance", "file_pos, sk_id_bureau", {"status": "bureau_bal_status__"}
)

APPLICATION_INDICATORS = _one_hot_long_sql(
    "previous_application",
    "sk_id_prev",
    {c: f"{c}_" for c in TEXT["previous_application"]},
)

ENCODED_CREDITS = f"SELECT {_CREDIT_IDS}, name AS feature, value FROM ({union(_CREDIT_FEATURE_QUERIES)})"

APPLICANT_CODES = f"""
    SELECT sk_id_curr, {", ".join(map(_code, TEXT["application_train"]))}
    FROM (SELECT *, {", ".join(map(_first_position_sql, TEXT["application_train"]))}
          FROM application_train)"""
