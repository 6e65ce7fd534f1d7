"""One-hot and label encoding of categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.naming import require_unique_names, value_label
from loanloom.functions.sql_text import quoted, text, string_array_literal
from loanloom.operators.columns import require_columns, get_categorical_columns
from loanloom.operators.features import Feature, FeatureTable
from loanloom.operators.skew import lookup_join
from loanloom.operators.vocabulary import Categories, fit_categories, cross_join_values

# Code assigned to nulls and out-of-vocabulary values.
UNKNOWN_CODE = -1
# Vocabularies up to this size are inlined in the query plan as literals; larger ones are joined.
MAX_INLINE_CODES = 256


def default_indicator_prefixes(columns: Sequence[str]) -> dict[str, str]:
    """Map each column to its default indicator prefix, ``<column>_``."""
    return {column: f"{column}_" for column in columns}


def one_hot(
    df: DataFrame,
    prefixes: Mapping[str, str] | None = None,
    categories: Categories | None = None,
) -> FeatureTable:
    """Append a 0/1 indicator, ``<prefix><value>``, per category of each column in ``prefixes``.

    All string columns are encoded by default. No category is dropped, and null is encoded as all
    zeros. Pass ``categories`` to reproduce the schema of an earlier run.
    """
    if prefixes is None:
        prefixes = default_indicator_prefixes(get_categorical_columns(df))
    require_columns(df, prefixes)
    if categories is None:
        categories = fit_categories(df, list(prefixes))
    features = build_indicator_features(prefixes, categories)
    require_unique_names(
        [*df.columns, *(f.column for f in features.values())], "the indicators"
    )
    indicator_exprs = (
        f"tinyint({equals_value_sql(*category)}) AS {quoted(feature.column)}"
        for category, feature in features.items()
    )
    return FeatureTable(df.selectExpr("*", *indicator_exprs), list(features.values()))


def one_hot_long(
    df: DataFrame,
    id_columns: Sequence[str],
    column: str,
    prefix: str,
    vocabulary_df: DataFrame,
) -> DataFrame:
    """One-hot encode a column in long format: the ID columns, ``indicator`` and a 0/1 ``value``.

    ``vocabulary_df`` has a single string column and can be any size.
    """
    require_columns(df, [*id_columns, column])
    projected_df = df.selectExpr(
        *map(quoted, id_columns), f"string({quoted(column)}) AS _own"
    )
    return cross_join_values(projected_df, vocabulary_df.toDF("_value")).selectExpr(
        *map(quoted, id_columns),
        f"{text(prefix)} || _value AS indicator",
        "tinyint(_own <=> _value) AS value",
    )


def build_indicator_features(
    prefixes: Mapping[str, str], categories: Categories
) -> dict[tuple[str, str], Feature]:
    """Map each (column, value) pair to its indicator, in ``prefixes`` then category order."""
    return {
        (column, value): Feature(
            prefix + value, prefix + value_label(value), "indicator"
        )
        for column, prefix in prefixes.items()
        for value in categories[column]
    }


def equals_value_sql(column: str, value: str) -> str:
    """Build a null-safe SQL equality check between the column, cast to string, and ``value``."""
    return f"string({quoted(column)}) <=> {text(value)}"


def apply_label_encoding(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace string columns with their integer codes from ``fit_label_encoding``.

    The encoding may have been fitted on a different table.
    """
    require_columns(df, columns)
    vocabularies = {column: [] for column in columns}
    for row in sorted(
        codes_df.filter(f"code <= {MAX_INLINE_CODES}").collect(), key=lambda r: r.code
    ):
        vocabularies.get(row.column_name, []).append(row.value)

    select_exprs = {column: quoted(column) for column in df.columns}
    for index, (column, values) in enumerate(vocabularies.items()):
        if len(values) <= MAX_INLINE_CODES:
            code_expr = f"array_position({string_array_literal(values)}, string({quoted(column)})) - 1"
        else:
            code_expr = f"_code{index}"
            lookup_df = codes_df.filter(f"column_name = {text(column)}")
            lookup_df = lookup_df.selectExpr(
                f"value AS {quoted(column)}", f"code AS {code_expr}"
            )
            df = lookup_join(df, lookup_df, column)
        select_exprs[column] = (
            f"coalesce({code_expr}, {UNKNOWN_CODE}) AS {quoted(column)}"
        )
    return df.selectExpr(*select_exprs.values())
