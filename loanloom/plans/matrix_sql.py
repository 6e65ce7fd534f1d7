"""DuckDB SQL for the training matrix and its variants."""

from collections.abc import Callable

from loanloom.plans.history_sql import bureau_rollup_sql, loan_rollup_sql
from loanloom.sources.tables_sql import (
    APPLICANT_HISTORY_TABLES,
    TABLES,
    TEXT,
    head,
    get_measure_columns,
    downcast_doubles,
    unpivot_numeric_columns,
    unpivot_string_columns,
    union,
)


def codes(applicants: str) -> str:
    """Returns SQL that label-encodes the applicants' string columns by first appearance."""
    return f"""SELECT name, value,
                      row_number() OVER (PARTITION BY name ORDER BY min(file_pos)) - 1 AS code
        FROM {unpivot_string_columns(applicants, "file_pos", TEXT["application_train"])}
        WHERE value IS NOT NULL GROUP BY name, value"""


def matrix(
    resolve_table: Callable[[str], str] = str,
    applicants: str = "the_application_train",
    ids: str = "sk_id_curr, target",
) -> str:
    """Returns SQL for the long-format matrix; ``resolve_table`` maps table names to relations."""
    table_ctes = ", ".join(
        f"the_{name} AS (SELECT * FROM {resolve_table(name)})" for name in TABLES
    )
    rollups = [bureau_rollup_sql("the_bureau", "the_bureau_balance")]
    rollups += [
        loan_rollup_sql(name, f"the_{name}") for name in APPLICANT_HISTORY_TABLES[1:]
    ]
    return f"""WITH {table_ctes}, history AS MATERIALIZED ({union(rollups)})
        SELECT {ids}, name AS feature, value
        FROM {unpivot_numeric_columns(applicants, ids, get_measure_columns("application_train"))}
        UNION ALL
        SELECT {ids}, name, coalesce(code, -1)
        FROM {unpivot_string_columns(applicants, ids, TEXT["application_train"])}
        LEFT JOIN ({codes("the_application_train")}) USING (name, value)
        UNION ALL
        SELECT {ids}, feature, value
        FROM (SELECT {ids}, unnest((SELECT list(DISTINCT feature) FROM history)) AS feature
              FROM {applicants}
              UNION SELECT {ids}, unnest({_ALWAYS_PRESENT}) FROM {applicants})
        LEFT JOIN history USING (sk_id_curr, feature)"""


# Features that are generated even when a history table is empty.
_ALWAYS_PRESENT = [
    prefix + column
    for table, prefix, count_columns in (
        (
            "bureau",
            "avg_bureau_",
            ["count_bureau_per_curr", "avg_bureau_bal_bureau_bal_count"],
        ),
        ("previous_application", "avg_prev_app_", ["count_prev_per_curr"]),
        ("pos_cash", "avg_pos_cash_", ["count_prev_per_curr"]),
        ("credit_card", "cc_bal_", ["count_prev_per_curr"]),
        ("installments", "inst_pay_", ["count_prev_per_curr"]),
    )
    for column in get_measure_columns(table) + count_columns
]

TRAINING_MATRIX = matrix()
SAMPLED_TRAINING_MATRIX = matrix(
    lambda name: downcast_doubles(name, head(name, one_in=1000))
)
SCORING_MATRIX = matrix(applicants="application_test", ids="sk_id_curr")
