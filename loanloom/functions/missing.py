"""Column type checks and missing-value handling. A value is missing if it is null or NaN."""

from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from loanloom.functions.sql_text import quoted


def is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def nan_to_null_sql(field: StructField) -> str:
    """Returns a SQL expression that replaces NaN with null, so aggregates skip both."""
    column = quoted(field.name)
    return f"nanvl({column}, NULL)" if is_floating(field) else column
