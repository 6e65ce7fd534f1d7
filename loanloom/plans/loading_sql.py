"""DuckDB SQL for the jobs that read delivered files and the data dictionary."""

from collections.abc import Mapping

from loanloom.sources.tables_sql import (
    DOUBLES,
    INTEGERS,
    KEYS,
    TEXT,
    head,
    union,
    replace_nans_with_null,
)

NULL_MARKERS_SQL = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def get_export_schema(table: str) -> dict[str, str]:
    column_groups = (
        (KEYS, "BIGINT"),
        (TEXT, "VARCHAR"),
        (INTEGERS, "BIGINT"),
        (DOUBLES, "DOUBLE"),
    )
    return {
        column: data_type
        for columns, data_type in column_groups
        for column in columns[table]
    }


_FEED_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "bureau": get_export_schema("bureau")
    | {
        "reported_on": "VARCHAR",
        "disputed": "BOOLEAN",
        "reserved": "DOUBLE",
        "remark": "VARCHAR",
    },
    "installments": get_export_schema("installments"),
}


def matches_type_sql(field: str, data_type: str) -> str:
    return {
        "BIGINT": f"""(regexp_full_match({field}, '[+-]?[0-9]+')
                       AND try_cast({field} AS BIGINT) IS NOT NULL)""",
        "DOUBLE": f"""regexp_full_match({field},
                      '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')""",
        "BOOLEAN": f"lower({field}) IN ('true', 'false')",
        "VARCHAR": "true",
    }[data_type]


def inferred_type(field: str) -> str:
    """Returns an aggregate expression that infers a column's type from its raw values."""
    is_not_null = f"{field} NOT IN {NULL_MARKERS_SQL}"
    cases = " ".join(
        f"WHEN bool_and({matches_type_sql(field, data_type)}) FILTER ({is_not_null}) THEN '{data_type.lower()}'"
        for data_type in ("BIGINT", "DOUBLE", "BOOLEAN")
    )
    return f"CASE {cases} WHEN bool_or({is_not_null}) THEN 'string' ELSE 'double' END"


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '((?:[^",]|"[^"]*")*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


_LINES = f"""(
    SELECT file_id, feed, received_at, record_no, {_fields("line")} AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
          FROM (SELECT DISTINCT file_id, feed, received_at,
                       regexp_extract_all(decode(content), '(?:[^"\\r\\n]|"[^"]*")+') AS lines
                FROM csv_files)))"""


def _validate_records(feed: str) -> str:
    data_types = _FEED_SCHEMAS[feed].values()
    all_fields_valid = " AND ".join(
        f"(fields[{i}] IN {NULL_MARKERS_SQL} OR {matches_type_sql(f'fields[{i}]', data_type)})"
        for i, data_type in enumerate(data_types, start=1)
    )
    return f"""SELECT *, CASE WHEN len(fields) != {len(data_types)} THEN 'wrong_length'
                              WHEN fields[1] IN {NULL_MARKERS_SQL} THEN 'missing_id'
                              WHEN {all_fields_valid} THEN 'sound' ELSE 'bad_value' END AS verdict
        FROM {_LINES} WHERE feed = '{feed}' AND record_no > 0"""


def select_valid_records(feed: str, id_columns: str = "file_id, record_no") -> str:
    cast_exprs = ", ".join(
        f"CASE WHEN fields[{i}] NOT IN {NULL_MARKERS_SQL} THEN try_cast(fields[{i}] AS {data_type}) END AS {name}"
        for i, (name, data_type) in enumerate(_FEED_SCHEMAS[feed].items(), start=1)
    )
    return f"SELECT {id_columns}, {cast_exprs} FROM ({_validate_records(feed)}) WHERE verdict = 'sound'"


VALID_CREDIT_RECORDS = select_valid_records("bureau")

RECORD_COUNTS_BY_FILE = f"""
    SELECT file_id, files.feed, n_deliveries, count(verdict) AS n_records,
           count(*) FILTER (verdict = 'wrong_length') AS n_wrong_length,
           count(*) FILTER (verdict = 'missing_id') AS n_missing_id,
           count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
           count(*) FILTER (verdict = 'sound') AS n_sound
    FROM (SELECT file_id, feed, count(*) AS n_deliveries FROM csv_files GROUP BY ALL) AS files
    LEFT JOIN ({union(map(_validate_records, _FEED_SCHEMAS))}) USING (file_id) GROUP BY ALL"""

FEED_COLUMN_TYPES = f"""
    WITH lines AS MATERIALIZED {_LINES}
    SELECT feed, column_name, position::INTEGER AS position,
           {inferred_type("field")} AS inferred_type,
           count(*) FILTER (field NOT IN {NULL_MARKERS_SQL}) AS n_values,
           count(*) FILTER (field IN {NULL_MARKERS_SQL}) AS n_missing
    FROM (SELECT header.feed, unnest(header.fields) AS column_name,
                 generate_subscripts(header.fields, 1) AS position,
                 unnest(CASE WHEN line.record_no > 0 THEN line.fields END) AS field
          FROM lines AS header JOIN lines AS line USING (file_id)
          WHERE header.record_no = 0 AND len(line.fields) = len(header.fields))
    GROUP BY ALL"""

DICTIONARY_ENTRIES = f"""
    SELECT line_no, fields[1] AS table_name, fields[2] AS column_name,
           fields[3] AS description, fields[4] AS note
    FROM (SELECT line_no,
                 list_transform({_fields("line")},
                                lambda g: CASE WHEN g NOT IN {NULL_MARKERS_SQL} THEN g END) AS fields
          FROM (SELECT line_no,
                       array_to_string(list_transform(regexp_extract_all(hex(raw_line), '..'),
                                       lambda byte: chr(('0x' || byte)::INTEGER)), '') AS line
                FROM column_descriptions
                WHERE line_no > (SELECT min(line_no) FROM column_descriptions)
                      AND octet_length(raw_line) > 0))"""

LINES_BY_FILE = """
    SELECT DISTINCT file_id, feed, len(lines) - (lines[-1] = '')::BIGINT AS n_lines
    FROM (SELECT file_id, feed, string_split(decode(content), chr(10)) AS lines FROM csv_files)"""

FIRST_PERCENT_OF_PAYMENTS = f"""
    SELECT * FROM {replace_nans_with_null("installments", head("installments", one_in=100))}"""
