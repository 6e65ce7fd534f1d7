"""DuckDB reference queries for the history table rollups."""

from collections.abc import Mapping

from loanloom.sources.tables_sql import (
    LOAN_HISTORY_TABLES,
    TEXT,
    nan_to_null,
    get_measure_columns,
    unpivot_numeric_columns,
    union,
)

BUREAU_PREFIXES = {
    "credit_active": "cr_act__",
    "credit_currency": "cr_ccy__",
    "credit_type": "cr_typ__",
}
_LOAN_FEATURE_NAMING = {
    "previous_application": (
        "avg_prev_app_",
        {c: f"{c}_" for c in TEXT["previous_application"]},
    ),
    "pos_cash": (
        "avg_pos_cash_",
        {"name_contract_status": "pos_cash_name_contract_status__"},
    ),
    "credit_card": (
        "cc_bal_",
        {"name_contract_status": "cc_bal_name_contract_status__"},
    ),
    "installments": ("inst_pay_", {}),
}


def build_indicator_queries(
    source: str, id_cols: str, prefixes: Mapping[str, str]
) -> list[str]:
    """Build a query per column returning IDs, ``name`` and a 0/1 ``value`` per row and category."""
    return [f"""SELECT {id_cols}, '{prefix}' || category AS name,
                   ({column} IS NOT DISTINCT FROM category)::DOUBLE AS value
            FROM (SELECT {id_cols}, {column},
                         unnest((SELECT list(DISTINCT {column}) FROM {source})) AS category
                  FROM {source})
            WHERE category IS NOT NULL""" for column, prefix in prefixes.items()]


def _means(queries: list[str], key: str, prefix: str) -> str:
    return f"""SELECT {key}, '{prefix}' || name AS feature, avg(value) AS value
        FROM ({union(queries)}) GROUP BY ALL"""


def _drop_null_applicants_sql(query: str) -> str:
    return f"SELECT * FROM ({query}) WHERE sk_id_curr IS NOT NULL"


def credit_rollup_sql(balances: str) -> str:
    count_sql = f"""SELECT sk_id_bureau, 'bureau_bal_count', count(months_balance)
        FROM {balances} GROUP BY 1"""
    indicator_queries = build_indicator_queries(
        balances, "sk_id_bureau", {"status": "bureau_bal_status__"}
    )
    return _means([*indicator_queries, count_sql], "sk_id_bureau", "avg_bureau_bal_")


def bureau_rollup_sql(bureau: str, balances: str) -> str:
    queries = [
        unpivot_numeric_columns(bureau, "sk_id_curr", get_measure_columns("bureau")),
        *build_indicator_queries(bureau, "sk_id_curr", BUREAU_PREFIXES),
        f"""SELECT sk_id_curr, feature, value
            FROM {bureau} JOIN ({credit_rollup_sql(balances)}) USING (sk_id_bureau)""",
        f"""SELECT sk_id_curr,
                   unnest((SELECT list(DISTINCT feature) FROM ({credit_rollup_sql(balances)}))), NULL
            FROM {bureau}""",
        f"SELECT sk_id_curr, 'avg_bureau_bal_bureau_bal_count', NULL FROM {bureau}",
        f"SELECT sk_id_curr, 'count_bureau_per_curr', count(*) FROM {bureau} GROUP BY 1",
    ]
    return _means(queries, "sk_id_curr", "avg_bureau_")


def loan_rollup_sql(table: str, source: str | None = None) -> str:
    feature_prefix, indicator_prefixes = _LOAN_FEATURE_NAMING[table]
    source = source or table
    queries = [
        unpivot_numeric_columns(source, "sk_id_curr", get_measure_columns(table)),
        *build_indicator_queries(source, "sk_id_curr", indicator_prefixes),
        f"SELECT sk_id_curr, 'count_prev_per_curr', count(*) FROM {source} GROUP BY 1",
    ]
    return _means(queries, "sk_id_curr", feature_prefix)


def payment_features_sql(source: str) -> str:
    mean_exprs = ", ".join(
        f"avg({nan_to_null(c)}) AS inst_pay_{c}"
        for c in get_measure_columns("installments")
    )
    return f"""SELECT sk_id_curr, {mean_exprs}, count(*)::DOUBLE AS inst_pay_count_prev_per_curr
        FROM {source} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""


def _loan_means_sql(table: str) -> str:
    mean_exprs = ", ".join(
        f"avg({nan_to_null(column)}) AS {column}"
        for column in get_measure_columns(table)
    )
    loans_sql = f"""(SELECT * FROM (SELECT sk_id_prev, sk_id_curr FROM previous_application)
        LEFT JOIN (SELECT sk_id_prev, {mean_exprs}, count(*) AS n_rows FROM {table} GROUP BY 1)
        USING (sk_id_prev))"""
    unpivot_sql = unpivot_numeric_columns(
        loans_sql, "sk_id_curr", [*get_measure_columns(table), "n_rows"]
    )
    return _means([unpivot_sql], "sk_id_curr", f"{table}_")


BUREAU_BALANCE_FEATURES = credit_rollup_sql("bureau_balance")
BUREAU_FEATURES = _drop_null_applicants_sql(
    bureau_rollup_sql("bureau", "bureau_balance")
)
PREVIOUS_APPLICATION_FEATURES = _drop_null_applicants_sql(
    loan_rollup_sql("previous_application")
)
POS_CASH_FEATURES = _drop_null_applicants_sql(loan_rollup_sql("pos_cash"))
CREDIT_CARD_FEATURES = _drop_null_applicants_sql(loan_rollup_sql("credit_card"))
INSTALLMENT_FEATURES = payment_features_sql("installments")
PREVIOUS_LOAN_FEATURES = _drop_null_applicants_sql(
    union(map(_loan_means_sql, LOAN_HISTORY_TABLES))
)
