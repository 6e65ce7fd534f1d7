"""Run each corpus operator on a directory's full ``documents`` table with production settings.

Queries return digests rather than texts and token ids, so runs are cheap to compare. Results depend
on intermediate tables in the shared directory. To clean those up, write the result inside
``loanloom.workspace.intermediate_tables``.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs import default_settings
from loanloom.llm import (
    chunk_dedup,
    decontamination,
    exact_dedup,
    language,
    packing,
    pii,
    sharding,
    simhash,
    suffix_dedup,
    token_files,
)
from loanloom.llm.documents import content
from loanloom.llm.repeats import total_span_length
from loanloom.llm.tokenizing import DocumentTokenizer, get_vocabulary_path
from loanloom.session import prepare_session
from loanloom.sources.tables import read_table
from loanloom.workspace import new_work_folder

N_SHARDS = 40
STREAM_VOCABULARY = "byte_bpe_50k.json"
STREAM_END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1

# Delete a step's shuffle files once its table is written instead of waiting for garbage collection.
STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def corpus_step(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an entry point to prepare its session (first argument) and apply ``STEP_SETTINGS``."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        prepare_session(spark)
        with default_settings(spark, STEP_SETTINGS):
            return function(spark, *args, **kwargs)

    return wrapper


def is_held_out() -> Column:
    """Flag the quarter of document ids held out from training to evaluate accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def get_packing_tokenizer(tokenizer_dir: str | None = None) -> DocumentTokenizer:
    return DocumentTokenizer(
        get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), PACKING_END_ID
    )


@corpus_step
def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 2.
    """
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, input_dir, "documents")
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


@corpus_step
def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    docs = read_table(spark, input_dir, "documents")
    profiles = language.fit_language_profiles(docs.filter(~is_held_out()))
    predictions_df = language.identify_languages(docs, profiles)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


@corpus_step
def token_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    folder = output_dir or new_work_folder(spark, "token-stream")
    tokenizer = DocumentTokenizer(
        get_vocabulary_path(STREAM_VOCABULARY, tokenizer_dir), STREAM_END_ID
    )
    token_files.write_token_files(
        read_table(spark, input_dir, "documents"), folder, tokenizer
    )
    tokenized_df = token_files.read_documents(spark, folder)
    return tokenized_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


@corpus_step
def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    groups_df = exact_dedup.find_exact_duplicate_groups(
        read_table(spark, input_dir, "documents")
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


@corpus_step
def repeated_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen chunks from each document and count repeated and removed bytes."""
    deduplicated_df = chunk_dedup.remove_repeated_chunks(
        read_table(spark, input_dir, "documents")
    )
    return deduplicated_df.select(
        *_removal_count_columns(),
        total_span_length(F.col("repeated")).alias("n_repeated"),
        "text",
    )


@corpus_step
def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by ``benchmark`` 10-grams and summarize matched items."""
    docs, benchmark_df = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlap(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


@corpus_step
def shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size.

    ``grown_shard`` is null because size balancing makes no guarantees when a shard is added.
    """
    docs = read_table(spark, input_dir, "documents")
    return sharding.assign_shards(docs, N_SHARDS, payload=F.crc32(content())).select(
        "doc_id",
        "size",
        F.col("payload").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


@corpus_step
def repeated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return removal counts and a digest per document."""
    deduplicated_df = suffix_dedup.remove_repeated_substrings(
        read_table(spark, input_dir, "documents")
    )
    return deduplicated_df.select(
        *_removal_count_columns(), F.sha2("kept", 256).alias("kept_sha256")
    )


@corpus_step
def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core types."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    return pii.detect_pii(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(serialize_spans(filter_spans_by_kind(*core_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


@corpus_step
def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token training sequences."""
    docs = read_table(spark, input_dir, "documents")
    return compute_piece_checksums(
        packing.pack_sequences(docs, get_packing_tokenizer(tokenizer_dir))
    ).drop("ids")


def compute_piece_checksums(pieces_df: DataFrame) -> DataFrame:
    """Return packed pieces with a CRC32 checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _removal_count_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("n_bytes"),
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
    ]
