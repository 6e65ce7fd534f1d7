"""DuckDB SQL helpers for the lender's tables, shared by the other ``_sql`` modules.

Columns and rules are deliberately redefined here rather than imported from the jobs under test.
"""

from collections.abc import Iterable, Sequence

_TEXT = {
    "application_train": """contract_type sales_channel owns_car income_type education
        family_status housing occupation employer_sector apply_weekday""",
    "bureau": "credit_active credit_currency credit_type",
    "bureau_balance": "status",
    "previous_application": """contract_type outcome channel loan_purpose reject_reason
        client_type goods_category price_band""",
    "pos_cash": "name_contract_status",
    "credit_card": "name_contract_status",
    "installments": "",
}
_KEYS = {
    "application_train": "sk_id_curr target",
    "bureau": "sk_id_bureau sk_id_curr",
    "bureau_balance": "sk_id_bureau",
    "previous_application": "sk_id_prev sk_id_curr",
    "pos_cash": "sk_id_prev sk_id_curr",
    "credit_card": "sk_id_prev sk_id_curr",
    "installments": "sk_id_prev sk_id_curr",
}
_INTEGERS = {
    "application_train": """cnt_children days_birth days_employed days_at_address apply_hour
        region_rating branch_code score_shift flag_phone cnt_enquiries""",
    "bureau": "days_credit days_overdue days_end_planned days_end_actual days_update cnt_prolong",
    "bureau_balance": "months_balance",
    "previous_application": "days_decision cnt_terms apply_hour seller_area risk_grade",
    "pos_cash": "months_balance cnt_terms days_past_due",
    "credit_card": "months_balance cnt_drawings days_past_due",
    "installments": "plan_version payment_no days_due days_paid",
}
_DOUBLES = {
    "application_train": """amt_income amt_credit amt_annuity amt_goods car_age home_area
        region_density ext_score_1 ext_score_2 ext_score_3 legacy_score""",
    "bureau": "amt_credit amt_debt amt_limit amt_overdue amt_annuity",
    "bureau_balance": "",
    "previous_application": "amt_requested amt_credit amt_annuity amt_down rate_down rate_interest",
    "pos_cash": "terms_left amt_arrears",
    "credit_card": """amt_balance amt_limit amt_drawn_cash amt_drawn_shop amt_min_due amt_paid
        rate_monthly""",
    "installments": "amt_due amt_paid amt_interest amt_late_fee",
}

TEXT, KEYS, INTEGERS, DOUBLES = (
    {table: columns.split() for table, columns in columns_by_table.items()}
    for columns_by_table in (_TEXT, _KEYS, _INTEGERS, _DOUBLES)
)
TABLES = tuple(TEXT)
LOAN_HISTORY_TABLES = ("pos_cash", "credit_card", "installments")
APPLICANT_HISTORY_TABLES = ("bureau", "previous_application", *LOAN_HISTORY_TABLES)


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def get_measure_columns(table: str) -> list[str]:
    """Return the numeric columns that are averaged in a rollup."""
    return [
        column
        for column in INTEGERS[table] + DOUBLES[table]
        if column != "months_balance"
    ]


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite values with null.

    Avoids ``isnan``, which DuckDB may evaluate from Parquet statistics that exclude NaN.
    """
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def replace_nans_with_null(table: str, source: str | None = None) -> str:
    replacements = ", ".join(
        f"{nan_to_null(column)} AS {column}" for column in DOUBLES[table]
    )
    return f"(SELECT * {f'REPLACE ({replacements})' if replacements else ''} FROM {source or table})"


def unpivot_numeric_columns(
    source: str, id_columns: str, columns: Sequence[str], data_type: str = "DOUBLE"
) -> str:
    """Return SQL that unpivots numeric columns to ``name`` and ``value`` (null if missing)."""
    values = ", ".join(f"{nan_to_null(column)}::{data_type}" for column in columns)
    names = f"unnest({list(columns)}::VARCHAR[]) AS name"
    return f"(SELECT {id_columns}, {names}, unnest([{values}]::{data_type}[]) AS value FROM {source})"


def unpivot_string_columns(source: str, id_columns: str, columns: Sequence[str]) -> str:
    """Return SQL that unpivots string columns to ``name`` and ``value``, keeping nulls."""
    names = f"unnest({list(columns)}::VARCHAR[]) AS name"
    values = f"unnest([{', '.join(columns)}]::VARCHAR[]) AS value"
    return f"(SELECT {id_columns}, {names}, {values} FROM {source})"


def head(table: str, one_in: int) -> str:
    return f"""(SELECT * FROM {table}
        QUALIFY row_number() OVER (ORDER BY file_pos) <= (count(*) OVER () + 1) // {one_in})"""


def integer_type(min_value: str, max_value: str) -> str:
    return f"""CASE WHEN {min_value} > -128 AND {max_value} < 127 THEN 'tinyint'
        WHEN {min_value} > -32768 AND {max_value} < 32767 THEN 'smallint'
        WHEN {min_value} > -2147483648 AND {max_value} < 2147483647 THEN 'int' ELSE 'bigint' END"""


def precision_class(max_abs_value: str) -> str:
    return f"""CASE WHEN {max_abs_value} < 65504 THEN 'half'
        WHEN {max_abs_value} < 3.4028234663852886e38 THEN 'single' ELSE 'double' END"""


def round_to_precision(value: str, precision: str) -> str:
    """Return SQL that rounds a double to the nearest value at the given precision, ties to even."""
    ulp = f"pow(2, floor(log2(greatest(abs({value}), pow(2, -14)))) - 10)"
    floor_ulps = f"floor({value} / {ulp})"
    round_up = f"""CASE sign({value} / {ulp} - {floor_ulps} - 0.5)
        WHEN 0 THEN abs({floor_ulps} % 2) WHEN 1 THEN 1 END"""
    return f"""CASE {precision} WHEN 'half' THEN ({floor_ulps} + coalesce({round_up}, 0)) * {ulp}
        WHEN 'single' THEN {value}::FLOAT::DOUBLE ELSE {value} END"""


def downcast_doubles(table: str, source: str | None = None) -> str:
    """Return SQL that rounds each double column to the lowest precision that fits its range."""
    replacements = ", ".join(
        f"{round_to_precision(column, precision_class(f'max(abs({column})) OVER ()'))} AS {column}"
        for column in DOUBLES[table]
    )
    projection = f"* REPLACE ({replacements})" if replacements else "*"
    return f"(SELECT {projection} FROM {replace_nans_with_null(table, source)})"
