"""Column selection, validation and renaming."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from loanloom.errors import MissingInputError
from loanloom.functions.missing import nan_to_null_sql
from loanloom.functions.naming import require_unique_names
from loanloom.functions.sql_text import quoted


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the table"
) -> None:
    """Raise ``MissingInputError`` listing any required columns that are missing."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise MissingInputError(
            f"{description} lacks the required columns {', '.join(missing_columns)}"
        )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, columns)
    return df if list(columns) == df.columns else df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise if a column doesn't exist."""
    require_columns(df, columns)
    return select_columns(
        df, [column for column in df.columns if column not in columns]
    )


def get_categorical_columns(df: DataFrame, skip: Collection[str] = ()) -> list[str]:
    """Return the names of the categorical (string) columns in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in skip
    ]


def get_measure_fields(df: DataFrame, skip: Collection[str] = ()) -> list[StructField]:
    """Return the fields that can be averaged (numeric, or boolean as 0/1) in schema order."""
    return [
        field
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in skip
    ]


def prefix_columns(df: DataFrame, prefix: str, keys: Collection[str] = ()) -> DataFrame:
    """Add a prefix to every non-key column name."""
    require_columns(df, keys)
    names = [column if column in keys else prefix + column for column in df.columns]
    require_unique_names(names, f"the prefix {prefix!r}")
    return df.toDF(*names)


def split_label(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Return the DataFrame without its label column, and a DataFrame of keys and labels."""
    return drop_columns(df, [label]), select_columns(df, [key, label])


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, ignoring any that aren't in the DataFrame."""
    cast_exprs = {
        c: f"CAST({quoted(c)} AS {dtype}) AS {quoted(c)}"
        for c, dtype in column_types.items()
    }
    return df.selectExpr(
        *(cast_exprs.get(column, quoted(column)) for column in df.columns)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return df.selectExpr(
        *(f"{nan_to_null_sql(f)} AS {quoted(f.name)}" for f in df.schema)
    )
