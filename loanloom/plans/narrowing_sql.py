"""DuckDB SQL for the jobs that downcast numeric types."""

from loanloom.plans.profiles_sql import COLUMN_RANGES
from loanloom.sources.tables_sql import (
    APPLICANT_HISTORY_TABLES,
    DOUBLES,
    TABLES,
    nan_to_null,
    integer_type,
    downcast_doubles,
    precision_class,
    round_to_precision,
    union,
)


def _select_rounded_values(table: str, column: str) -> str:
    """Returns a subquery with each row's applicant ID, ``value`` and rounded ``stored`` value."""
    rounded_expr = round_to_precision(
        "value", precision_class("max(abs(value)) OVER ()")
    )
    return f"""(SELECT *, {rounded_expr} AS stored
                FROM (SELECT sk_id_curr, {nan_to_null(column)} AS value FROM {table}))"""


def _column_precision_exprs(table: str, column: str) -> str:
    return f"""'{table}' AS table_name, '{column}' AS column_name,
               {precision_class("max(abs(value))")} AS precision_class"""


def _select_rounding_errors(table: str, column: str) -> str:
    mean_shifts = f"""(SELECT abs(avg(stored - value)) AS shift FROM {_select_rounded_values(table, column)}
                  WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)"""
    return f"""SELECT {_column_precision_exprs(table, column)},
                      count(*) FILTER (stored != value) AS n_changed,
                      max(abs(stored - value)) AS max_value_error,
                      (SELECT max(shift) FROM {mean_shifts}) AS max_mean_shift,
                      (SELECT avg(shift) FROM {mean_shifts}) AS avg_mean_shift
        FROM {_select_rounded_values(table, column)}"""


INTEGER_TYPES = f"""
    SELECT table_name, column_name, min_int AS min_value, max_int AS max_value,
           {integer_type("min_int", "max_int")} AS stored_type
    FROM ({COLUMN_RANGES})
    WHERE table_name || '.' || column_name
          NOT IN {tuple(f"{table}.{column}" for table in TABLES for column in DOUBLES[table])}"""

FLOAT_PRECISIONS = union(
    f"""SELECT {_column_precision_exprs(table, column)}, min(stored) AS min_value, max(stored) AS max_value
        FROM {_select_rounded_values(table, column)}"""
    for table in TABLES
    for column in DOUBLES[table]
)

COMPACT_APPLICANTS = f"SELECT * FROM {downcast_doubles('application_train')}"

ROUNDING_ERRORS = union(
    _select_rounding_errors(table, column)
    for table in APPLICANT_HISTORY_TABLES
    for column in DOUBLES[table]
)
