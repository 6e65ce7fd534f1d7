"""Corpus column expressions, and row keys that handle null or duplicate document ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text, with null replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def content() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("content")


def text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def select_keyed_contents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``content`` for every row."""
    return docs.select(doc_id(), text_hash(), content())


def row_key(hash_col: Column | None = None) -> Column:
    """Build a non-null composite key from the document id and text hash.

    Keys sort by id, with null ids last. ``hash_col`` overrides the ``text_hash`` column.
    """
    hash_col = F.col("text_hash") if hash_col is None else hash_col
    return F.struct(F.isnull("doc_id").alias("no_id"), doc_id(), hash_col).alias(
        "row_key"
    )


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``(doc_id, text_hash)`` in ``keys_df``.

    Among rows with the same id and text, keeps the one whose other columns sort first when cast to
    a string. Each task deduplicates locally before the shuffle.
    """
    keyed_df = docs.select(row_key(text_hash()), F.struct("*").alias("row"))
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        keyed_df.withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(keys_df.select(row_key()).distinct(), "row_key")
        .select("row.*")
    )


def with_collected_parts(
    contents: DataFrame, parts: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Add an array column holding each document's distinct rows from ``parts``.

    Both DataFrames must have ``doc_id`` and ``text_hash``. Parts are positions within a document,
    so the array size is bounded by the text length.

    The join doesn't reuse the aggregation's partitioning, so adaptive query execution can split
    partitions skewed by heavily duplicated rows.
    """
    key_cols = ["doc_id", "text_hash"]
    distinct_parts = F.collect_set(F.struct(*parts.drop(*key_cols).columns))
    aggregated_df = (
        parts.groupBy(key_cols)
        .agg(distinct_parts.alias(output_col))
        .select(row_key(), output_col)
    )
    return (
        contents.select("*", row_key())
        .join(aggregated_df, "row_key", how)
        .drop("row_key")
    )
