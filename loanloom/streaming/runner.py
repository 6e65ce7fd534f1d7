"""Helpers to read a table as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import MissingInputError, StoreError
from loanloom.files import Folder
from loanloom.operators.frames import create_local_dataframe
from loanloom.sources.store import Store
from loanloom.sources.tables import validate_table
from loanloom.workspace import intermediate_tables

# Process a backlog in micro-batches of this many files, so a restart replays at most one batch.
FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int,
    schema: str | None = None,
) -> DataFrame:
    """Read ``<table_name>.parquet`` as a stream. Given a DDL ``schema``, the source may start empty."""
    folder = Folder(spark, input_dir)
    file_name = f"{table_name}.parquet"
    if not folder.exists(file_name):
        raise MissingInputError(f"{folder.root} holds no {file_name} to stream from")
    schema = schema or spark.read.parquet(folder.path(file_name)).schema
    # By default Spark would skip a late file that is a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(schema).options(**options)
    # The file source requires a directory or a glob. Using a glob also supports a single file.
    return validate_table(
        table_name, reader.parquet(folder.path("{" + file_name + "}"))
    )


def run_stream_to_store(
    stream_name: str,
    stream_df: DataFrame,
    output_mode: str,
    apply_batch: Callable[[Store, DataFrame], object],
    output_dir: str | None,
    poll_seconds: float | None,
) -> Store:
    """Run a stream until all available data is processed, and return the updated store.

    If ``poll_seconds`` is set, run indefinitely and poll for new files at that interval.

    Each micro-batch is committed together with its batch ID. Spark may replay the last batch
    after a restart; the stored ID prevents it from being applied twice.
    """
    spark = stream_df.sparkSession
    store = Store(spark, output_dir)
    root = store.root
    last_batch_key = f"{stream_name}_last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.report.get(last_batch_key, -1)
        if batch_id == last_batch_id:
            # Spark only commits state when a batch is consumed, so write replays to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise StoreError(
                f"{root} holds batch {last_batch_id}, but its stream is at {batch_id}"
            )
        with intermediate_tables(spark), store:
            apply_batch(store, batch_df)
            store.note(**{last_batch_key: batch_id})

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start(checkpointLocation=f"{root}/_streams/{stream_name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    result_store = Store(spark, root)
    if last_batch_key not in result_store.report:
        # No data has arrived yet. Create the tables from an empty batch without committing them.
        apply_batch(result_store, create_local_dataframe(spark, [], stream_df.schema))
    return result_store
