"""DuckDB reference queries for the audit jobs."""

from loanloom.plans.summaries_sql import OUTCOME_COUNTS
from loanloom.sources.tables_sql import (
    APPLICANT_HISTORY_TABLES,
    DOUBLES,
    INTEGERS,
    LOAN_HISTORY_TABLES,
    TABLES,
    TEXT,
    nan_to_null,
    head,
    integer_type,
    union,
)

_APPLICANT_IDS_SQL = """(SELECT sk_id_curr FROM application_train
                  UNION SELECT sk_id_curr FROM application_test)"""


def _key_integrity_sql(child: str, key: str, parent: str) -> str:
    orphans = f"FROM {child} ANTI JOIN {parent} USING ({key})"
    return f"""SELECT '{child}' AS table_name, '{key}' AS key_column, count(*) AS n_rows,
            count(*) - count({key}) AS n_null_key,
            (SELECT count({key}) {orphans}) AS n_orphan_rows,
            (SELECT count(DISTINCT {key}) {orphans}) AS n_orphan_keys,
            (SELECT count(DISTINCT {key}) FROM {parent} ANTI JOIN {child} USING ({key}))
                AS n_childless_parents,
            (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {child} GROUP BY {key}))
                AS max_rows_per_key
        FROM {child}"""


def _route_mismatch_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, sk_id_curr,
            count(*) FILTER (direct = sk_id_curr AND owner = sk_id_curr) AS n_both,
            count(*) FILTER (direct = sk_id_curr) - n_both AS n_direct_only,
            count(*) FILTER (owner = sk_id_curr) - n_both AS n_loan_only
        FROM (SELECT h.sk_id_curr AS direct, p.sk_id_curr AS owner,
                     unnest(list_distinct([h.sk_id_curr, p.sk_id_curr])) AS sk_id_curr
              FROM {table} AS h LEFT JOIN previous_application AS p USING (sk_id_prev))
        GROUP BY sk_id_curr HAVING n_direct_only + n_loan_only > 0"""


def _has_history_sql(table: str) -> str:
    source = (
        "bureau JOIN bureau_balance USING (sk_id_bureau)"
        if table == "bureau_balance"
        else table
    )
    return f"coalesce(sk_id_curr IN (SELECT sk_id_curr FROM {source}), false) AS has_{table}"


def _sample_coverage_sql(table: str, key: str, parent: str) -> str:
    parent_join = f"SEMI JOIN {head(parent, one_in=100)} USING ({key})"
    return f"""SELECT *, n_kept_wanted / nullif(n_wanted, 0) AS coverage
        FROM (SELECT '{table}' AS table_name,
                     (SELECT count(*) FROM {head(table, one_in=100)}) AS n_kept,
                     (SELECT count(*) FROM {table} {parent_join}) AS n_wanted,
                     (SELECT count(*) FROM {head(table, one_in=100)} {parent_join}) AS n_kept_wanted)"""


def _categorical_compatibility_sql(column: str) -> str:
    return f"""SELECT '{column}' AS column_name, count({column}) AS n_values,
            (SELECT count({column}) FROM application_test
             ANTI JOIN application_train USING ({column})) AS n_unseen,
            NULL::VARCHAR AS stored_type, NULL::BIGINT AS n_overflow
        FROM application_test"""


def _numeric_compatibility_sql(column: str) -> str:
    value = nan_to_null(column)
    train_min, train_max = (
        f"(SELECT {agg}({value}) FROM application_train)" for agg in ("min", "max")
    )
    stored_type = (
        integer_type(train_min, train_max)
        if column in INTEGERS["application_train"]
        else "NULL"
    )
    overflow_cases = " ".join(
        f"WHEN '{dtype}' THEN count({value}) - count(try_cast({value} AS {dtype}))"
        for dtype in ("tinyint", "smallint", "int", "bigint")
    )
    return f"""SELECT '{column}', count({value}),
            count({value}) - count(*) FILTER ({value} BETWEEN {train_min} AND {train_max}),
            {stored_type}, CASE {stored_type} {overflow_cases} END
        FROM application_test"""


KEY_INTEGRITY = union(
    [
        *(
            _key_integrity_sql(table, "sk_id_curr", _APPLICANT_IDS_SQL)
            for table in APPLICANT_HISTORY_TABLES
        ),
        _key_integrity_sql("bureau_balance", "sk_id_bureau", "bureau"),
        *(
            _key_integrity_sql(table, "sk_id_prev", "previous_application")
            for table in LOAN_HISTORY_TABLES
        ),
    ]
)

HISTORY_ROUTE_MISMATCH = union(map(_route_mismatch_sql, LOAN_HISTORY_TABLES))

HISTORY_COVERAGE = f"""
    SELECT * EXCLUDE (target), {OUTCOME_COUNTS}
    FROM (SELECT target, {", ".join(map(_has_history_sql, TABLES[1:]))} FROM application_train) GROUP BY ALL"""

SAMPLE_COVERAGE = union(
    [
        *(
            _sample_coverage_sql(t, "sk_id_curr", "application_train")
            for t in APPLICANT_HISTORY_TABLES
        ),
        _sample_coverage_sql("bureau_balance", "sk_id_bureau", "bureau"),
    ]
)

NEW_APPLICANT_FIT = union(
    [
        *map(_categorical_compatibility_sql, TEXT["application_train"]),
        *map(
            _numeric_compatibility_sql,
            INTEGERS["application_train"] + DOUBLES["application_train"],
        ),
    ]
)
