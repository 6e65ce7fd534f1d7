"""Store a corpus as a single stream of token ids, in files that support random access.

Tasks write files in the ``addressable_codes`` format directly to a shared folder, using names that
are unique per attempt. Spark then commits the folder's ``manifest``, which lists the files from
successful attempts and their offsets in the stream. Readers rely only on the manifest, so orphaned
files from lost executors are ignored. The folder can be on any filesystem ``pyarrow.fs`` supports.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.errors import StoreError
from loanloom.files import Folder, resolve_hadoop_path
from loanloom.llm.addressable_codes import (
    CHUNK_BITS,
    TokenFile,
    check_chunk_bits,
    encode_file,
)
from loanloom.llm.batches import (
    build_binary_array,
    iter_bounded_batches,
    iter_bounded_slices,
    broadcast,
    sizes_to_offsets,
)
from loanloom.llm.documents import select_keyed_contents
from loanloom.llm.tokenizing import ID_TYPE, DocumentTokenizer
from loanloom.session import task_count
from loanloom.workspace import intermediate_tables, materialize

MANIFEST = "manifest"
# Target tokens per file. The writer rolls over after the document batch that reaches this count.
FILE_TOKENS = 1 << 22
TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    chunk_bits: Sequence[int] = CHUNK_BITS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write each row's token ids, including the end id, to a new folder by ascending ``doc_id``.

    Null or empty text is encoded as just the end id. Null document ids sort last, ties are broken
    by text hash, and duplicate rows are preserved. A document is never split across files,
    regardless of length. Empty input produces an empty manifest, and extra columns are ignored.
    """
    spark = docs.sparkSession
    check_chunk_bits(chunk_bits)
    if Folder(spark, folder).exists(MANIFEST):
        raise StoreError(f"{folder} already holds token files")
    uri = _resolve_uri(spark, folder)
    tokenizer_bc = broadcast(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for doc_ids, ids, offsets in _iter_file_contents(
            batches, tokenizer_bc.value, file_tokens
        ):
            name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.dac"
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.write(encode_file(doc_ids, ids, offsets, chunk_bits))
            entry = {
                "file": name,
                "part": partition_id,
                "n_documents": len(doc_ids),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    contents = select_keyed_contents(docs).withColumn("origin", F.spark_partition_id())
    written_files = (
        contents.repartitionByRange(task_count(spark), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "file string, part long, n_documents long, n_tokens long"
        )
        .withColumn("turn", F.monotonically_increasing_id())
    )
    with intermediate_tables(spark):
        _with_token_offsets(materialize(written_files, "token-files")).write.parquet(
            f"{folder}/{MANIFEST}"
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with ``file``, ``first_token``, ``n_tokens`` and ``n_documents``."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the offset in the token stream. ``ids`` is packed as little-endian uint32 values.
    """
    uri = _resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_token_file(uri, entry["file"]) as file:
                doc_ids, offsets = file.documents()
                for rows in iter_bounded_slices(offsets, TOKENS_PER_READ):
                    bounds = offsets[rows.start : rows.stop + 1]
                    ids = file.tokens(int(bounds[0]), int(bounds[-1] - bounds[0]))
                    columns = {
                        "doc_id": doc_ids[rows],
                        "start": entry["first_token"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": build_binary_array(
                            ids, (bounds - bounds[0]) * ID_TYPE.itemsize
                        ),
                    }
                    yield pa.record_batch(columns)

    manifest = read_manifest(spark, folder).repartition(task_count(spark), "file")
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each distinct ``position`` within the stream.

    Each lookup takes a few small reads, regardless of file size.
    """
    spark = positions.sparkSession
    uri = _resolve_uri(spark, folder)

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                with open_token_file(uri, name) as file:
                    ids += [
                        file.tokens(row["position"] - row["first_token"])[0]
                        for row in rows
                    ]
            yield batch.select(["position"]).append_column(
                "token_id", pa.array(ids, pa.int64())
            )

    last_token = "first_token + n_tokens - 1"
    range_bins = (
        f"sequence(first_token div {FILE_TOKENS}, ({last_token}) div {FILE_TOKENS})"
    )
    manifest = read_manifest(spark, folder).selectExpr(
        "*", f"explode({range_bins}) AS stretch"
    )
    range_condition = f"position BETWEEN first_token AND {last_token}"
    return (
        positions.selectExpr("bigint(position) AS position")
        .distinct()
        .join(
            manifest,
            F.expr(f"position div {FILE_TOKENS} = stretch AND {range_condition}"),
        )
        .sortWithinPartitions("position")
        .mapInArrow(lookup_tokens, "position long, token_id long")
    )


@contextmanager
def open_token_file(folder: str, name: str) -> Iterator[TokenFile]:
    """Open a file listed in the manifest. Data loaders can call this without a Spark session."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{root}/{name}") as file:
        yield TokenFile(file)


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, file_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and offsets for each output file of a partition."""

    def concat_chunks(chunks: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, ids, lengths = zip(*chunks)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(ids),
            sizes_to_offsets(np.concatenate(lengths)),
        )

    chunks, n_tokens = [], 0
    for batch in iter_bounded_batches(batches):
        ids, offsets = tokenizer.encode(batch["content"])
        chunks.append((batch["doc_id"], ids, np.diff(offsets)))
        n_tokens += len(ids)
        if n_tokens >= file_tokens:
            yield concat_chunks(chunks)
            chunks, n_tokens = [], 0
    if chunks:
        yield concat_chunks(chunks)


def _with_token_offsets(files: DataFrame) -> DataFrame:
    """Compute each file's global token offset using prefix sums within and across partitions."""

    def token_offset(window: Window):
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions = partitions.select(
        "part", token_offset(Window.orderBy("part")).alias("part_start")
    )
    first_token = F.col("part_start") + token_offset(
        Window.partitionBy("part").orderBy("turn")
    )
    return files.join(partitions, "part").select(
        "file", first_token.alias("first_token"), "n_tokens", "n_documents"
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI as resolved by Spark, with a pyarrow-compatible scheme."""
    fs, path = resolve_hadoop_path(spark, folder)
    return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())
