"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.functions.sql_text import quoted, text


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply SQL aggregates, or return the distinct keys if none are given."""
    if not agg_exprs:
        return df.selectExpr(*map(quoted, keys)).distinct()
    return df.groupBy(*map(quoted, keys)).agg(*map(F.expr, agg_exprs))


def compute_summary_rows(
    df: DataFrame, struct_exprs: Sequence[str], schema: str
) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    summary_expr = (
        f"CAST(array({', '.join(struct_exprs)}) AS array<struct<{schema}>>) AS summary"
    )
    return aggregate(df, [], summary_expr).selectExpr("inline(summary)")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    tables: Mapping[str, DataFrame], source_column: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a column with each row's source table name."""
    return union_all(
        df.selectExpr(f"{text(name)} AS {quoted(source_column)}", "*")
        for name, df in tables.items()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
