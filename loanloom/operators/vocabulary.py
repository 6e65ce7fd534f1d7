"""Vocabulary fitting for categorical columns. Values are always compared by exact match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import TooManyCategoriesError
from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import get_categorical_columns
from loanloom.operators.frames import aggregate, union_with_source
from loanloom.operators.ranking import with_row_numbers
from loanloom.session import task_count

# Maps each categorical column to its sorted distinct values.
Categories = Mapping[str, Sequence[str]]

# Maximum number of indicator columns per wide table, unless overridden in the session config.
# This guards against encoding free text. Label encoding and long-format results have no limit.
MAX_INDICATORS = 10_000
MAX_INDICATORS_SETTING = "spark.loanloom.maxIndicators"

# A vocabulary of up to this size is broadcast; a larger one is joined in pages of about this size.
VOCABULARY_PAGE_BYTES = 4 << 20


def unpivot_categoricals(
    table: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into IDs, ``column_name`` and a string ``value``, dropping nulls."""
    id_cols = list(map(quoted, ids))
    if columns:
        strings_df = table.selectExpr(
            *id_cols, *(f"string({c}) AS {c}" for c in map(quoted, columns))
        )
        long_df = strings_df.unpivot(id_cols, None, "column_name", "value")
    else:
        long_df = table.selectExpr(
            *id_cols, "string(NULL) AS column_name", "string(NULL) AS value"
        )
    return long_df.filter("value IS NOT NULL")


def fit_categories(table: DataFrame, columns: Sequence[str]) -> Categories:
    """Return the categories to one-hot encode, in code point order, using one table scan."""
    if not columns:
        return {}
    return collect_categories(unpivot_categoricals(table, columns).distinct(), columns)


def collect_categories(vocabulary_df: DataFrame, columns: Sequence[str]) -> Categories:
    """Collect sorted categories from a table with one row per ``column_name`` and ``value``."""
    limit = int(
        vocabulary_df.sparkSession.conf.get(MAX_INDICATORS_SETTING, str(MAX_INDICATORS))
    )
    rows = vocabulary_df.select("column_name", "value").take(limit + 1)
    categories = {column: [] for column in columns}
    for column, value in sorted(rows):
        categories[column].append(value)
    if len(rows) > limit:
        max_cardinality_col = max(columns, key=lambda column: len(categories[column]))
        raise TooManyCategoriesError(
            f"more than {limit} indicator columns would be needed, most for {max_cardinality_col}; "
            f"leave that column out, give it label codes or raise {MAX_INDICATORS_SETTING}"
        )
    return categories


def get_distinct_values(table: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values as strings, keeping the column name."""
    return (
        table.selectExpr(f"string({quoted(column)}) AS {quoted(column)}")
        .dropna()
        .distinct()
    )


def cross_join_values(table: DataFrame, values: DataFrame) -> DataFrame:
    """Cross-join ``table`` with ``values``, a single string column of any size.

    If the values exceed one page, rows are replicated per page to spread the join across tasks.
    """
    value_col = quoted(values.columns[0])
    num_bytes = (
        aggregate(values, [], f"sum(octet_length({value_col}) + 16)").first()[0] or 0
    )
    can_broadcast = num_bytes <= VOCABULARY_PAGE_BYTES
    num_pages = (
        1
        if can_broadcast
        else num_bytes // VOCABULARY_PAGE_BYTES + task_count(table.sparkSession)
    )
    paged_values_df = values.selectExpr(
        value_col, f"int(pmod(xxhash64({value_col}), {num_pages})) AS _page"
    )
    pages_df = aggregate(
        paged_values_df, ["_page"], f"collect_list({value_col}) AS _values"
    )
    return (
        table.selectExpr("*", f"explode(sequence(0, {num_pages - 1})) AS _page")
        .join(F.broadcast(pages_df) if can_broadcast else pages_df, "_page")
        .selectExpr(*map(quoted, table.columns), f"explode(_values) AS {value_col}")
    )


def count_values(table: DataFrame, order_by: str) -> DataFrame:
    """Return ``n_rows`` and ``first_pos`` (minimum ``order_by``) per column and category."""
    return aggregate(
        unpivot_categoricals(
            table, get_categorical_columns(table, skip=[order_by]), [order_by]
        ),
        ["column_name", "value"],
        "count(*) AS n_rows",
        f"min({quoted(order_by)}) AS first_pos",
    )


def fit_label_encoding(table: DataFrame, order_by: str) -> DataFrame:
    """Assign a ``code`` to each ``value`` per ``column_name``, in order of first appearance."""
    codes_df = with_row_numbers(
        count_values(table, order_by), ["column_name"], {"code": "first_pos"}
    )
    return codes_df.select("column_name", "value", "code")


def fit_vocabularies(tables: Mapping[str, DataFrame], order_by: str) -> DataFrame:
    """Return the count, sorted index and first-seen code of every category in the tables."""
    counts_df = union_with_source(
        {name: count_values(table, order_by) for name, table in tables.items()}
    )
    orderings = {"sorted_index": "value", "first_seen_code": "first_pos"}
    return with_row_numbers(counts_df, ["table_name", "column_name"], orderings).drop(
        "first_pos"
    )
