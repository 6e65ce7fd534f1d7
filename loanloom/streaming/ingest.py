"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import job
from loanloom.sources.deliveries import (
    DELIVERIES,
    PAYMENT_FEED,
    load_records,
    deduplicate_and_chunk_files,
)
from loanloom.sources.store import Store
from loanloom.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_stream_to_store,
)


@job
def stream_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load payment files into a typed table as they arrive, and quarantine malformed records.

    File IDs never expire from the deduplication state, so duplicates are dropped however late they arrive.
    """
    deliveries = read_table_stream(
        spark, input_dir, DELIVERIES, files_per_batch, schema
    )
    chunks = deduplicate_and_chunk_files(PAYMENT_FEED.files(deliveries))

    def load_batch(store: Store, batch_df: DataFrame) -> None:
        load_records(store, batch_df, PAYMENT_FEED)

    store = run_stream_to_store(
        "payment_files", chunks, "append", load_batch, output_dir, poll_seconds
    )
    return store.read(PAYMENT_FEED.records_table).drop("received_at")
