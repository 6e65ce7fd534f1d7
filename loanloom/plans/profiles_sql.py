"""DuckDB SQL for the exact profiles of the input tables."""

from loanloom.plans.loading_sql import DICTIONARY_ENTRIES, get_export_schema
from loanloom.sources.tables_sql import (
    DOUBLES,
    INTEGERS,
    KEYS,
    TABLES,
    nan_to_null,
    union,
)


def _range(table: str, column: str) -> str:
    value_expr = nan_to_null(column)
    int_expr, double_expr = (
        ("NULL", value_expr) if column in DOUBLES[table] else (value_expr, "NULL")
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                      count({value_expr}) AS n_values, count(*) - count({value_expr}) AS n_missing,
                      min({int_expr})::BIGINT AS min_int, max({int_expr})::BIGINT AS max_int,
                      min({double_expr})::DOUBLE AS min_double, max({double_expr})::DOUBLE AS max_double
        FROM {table}"""


def _select_missing_counts(table: str, column: str, data_type: str) -> str:
    value_expr = nan_to_null(column) if data_type == "DOUBLE" else column
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                      '{data_type.lower().replace("varchar", "string")}' AS data_type,
                      count(*) AS n_rows, count(*) - count({value_expr}) AS n_missing
        FROM {table}"""


_REAL_COLUMNS = union(
    _select_missing_counts(table, column, data_type)
    for table in TABLES
    for column, data_type in get_export_schema(table).items()
)

TABLE_SHAPES = union(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
               (SELECT count(*) - 1 FROM (DESCRIBE {table}))::INTEGER AS n_columns FROM {table}"""
    for table in (*TABLES, "application_test", "sample_submission")
)

COLUMN_RANGES = union(
    _range(table, column)
    for table in TABLES
    for column in KEYS[table] + INTEGERS[table] + DOUBLES[table]
)

COLUMN_CATALOG = f"""
    SELECT table_name, column_name, data_type, n_rows, n_missing,
           coalesce(n_entries, 0) AS n_entries, description
    FROM ({_REAL_COLUMNS})
    FULL JOIN (SELECT table_name, column_name, count(*) AS n_entries,
                      first(description ORDER BY line_no) AS description
               FROM ({DICTIONARY_ENTRIES})
               WHERE table_name IS NOT NULL AND column_name IS NOT NULL GROUP BY ALL)
    USING (table_name, column_name)"""
