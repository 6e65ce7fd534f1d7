"""Pipeline from raw documents to packed training sequences, built on ``loanloom.llm``.

Each stage takes a Spark session, the previous stage's output, and the input directory. All stages
except the last preserve the document schema, so a stage can be skipped or run on its own. Texts are
never truncated, null ids and extra columns are passed through regardless of column name, and every
stage accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import decontamination, exact_dedup, language, packing, simhash
from loanloom.llm.queries import (
    corpus_step,
    is_held_out,
    get_packing_tokenizer,
    compute_piece_checksums,
)
from loanloom.session import build_session
from loanloom.sources.tables import read_table
from loanloom.workspace import (
    intermediate_tables,
    materialize,
    new_work_folder,
    remove_earlier_tables,
)


@corpus_step
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drops documents that contain no letters or match none of the corpus's labelled languages.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from profile fitting.
    Duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language(
        docs, language.fit_language_profiles(docs.filter(~is_held_out()))
    )


@corpus_step
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicates texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null, empty and blank texts form one group, null ids sort last, and duplicate rows collapse
    to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


@corpus_step
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the lowest id in each cluster linked by a SimHash Hamming distance of at most two.

    Texts without words form one group, null ids sort last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@corpus_step
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drops documents containing a word 10-gram of a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and null and empty benchmark items match nothing. Duplicate rows
    are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@corpus_step
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs documents into 2,048-token sequences and returns each piece's position and token ids.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return compute_piece_checksums(
        packing.pack_sequences(docs, get_packing_tokenizer())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


@corpus_step
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Runs all stages on the ``documents`` table in ``sf_dir`` and returns the final output.

    The output is written to ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Intermediate tables are materialized as Parquet in the shared work
    directory, and each is deleted once the next has been written.
    """
    output_dir = output_dir or new_work_folder(spark, "packed-corpus")
    *filter_stages, (_, last_stage) = STAGES
    with intermediate_tables(spark):
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
            remove_earlier_tables(spark)
        last_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filters, deduplicates and packs a corpus."
    )
    parser.add_argument(
        "input_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    folders = parser.parse_args()
    run(build_session(), folders.input_dir, folders.output_dir)
