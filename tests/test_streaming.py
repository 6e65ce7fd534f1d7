"""Test that streams match batch results regardless of arrival order, batch size and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.plans import history_sql, matrix_sql
from loanloom.sources.store import Store
from loanloom.streaming import features, ingest, profiles, results_sql
from tests.awkward_tables import build_tables, write_tables
from tests.support import (
    SimulatedJobFailure,
    assert_same_table,
    data_folder,
    run_sql,
    stopped_at,
)

STREAMS = {
    "csv_files": (ingest.stream_csv_ingest, results_sql.SOUND_PAYMENT_RECORDS),
    "installments": (
        features.stream_installment_features,
        history_sql.INSTALLMENT_FEATURES,
    ),
    "bureau_balance": (
        features.stream_bureau_status_features,
        results_sql.MEAN_STATUS_SHARES,
    ),
    "application_test": (features.stream_applicant_features, matrix_sql.SCORING_MATRIX),
    "credit_card": (profiles.stream_column_ranges, results_sql.CARD_RANGES),
    "application_train": (
        profiles.stream_label_codes,
        results_sql.APPLICANT_VOCABULARY,
    ),
}


@pytest.mark.parametrize("streamed", STREAMS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, output, monkeypatch, streamed
):
    job, sql = STREAMS[streamed]
    tables = build_tables()
    source_table = tables.pop(streamed)
    folder = write_tables(tmp_path / "input", tables)
    source_dir = tmp_path / "input" / f"{streamed}.parquet"
    source_dir.mkdir()
    row_order = random.Random(3).sample(
        range(source_table.num_rows), source_table.num_rows
    )

    def write_source_file(start: int, end: int | None) -> None:
        pq.write_table(
            source_table.take(row_order[start:end]),
            source_dir / f"from-{start}.parquet",
        )

    write_source_file(0, 3)
    with stopped_at(Store, "commit"):
        job(spark, folder, output)
    assert_same_table(job(spark, folder, output), run_sql(folder, sql))

    original_commit = Store.commit

    def commit_then_fail(store: Store) -> None:
        original_commit(store)
        raise SimulatedJobFailure("stopped by the test")

    write_source_file(3, 9)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        job(spark, folder, output)

    write_source_file(9, 12)
    write_source_file(12, None)
    one_year_ago = time.time() - 365 * 86400
    os.utime(source_dir / "from-12.parquet", (one_year_ago, one_year_ago))
    assert_same_table(
        job(spark, folder, output, files_per_batch=1), run_sql(folder, sql)
    )
    assert Store(spark, output).version == 4


def test_stream_supports_single_file_source(spark):
    folder = data_folder("sf0.01")
    job, sql = STREAMS["bureau_balance"]
    assert_same_table(job(spark, folder), run_sql(folder, sql))


def test_micro_batch_writes_only_changed_applicants(spark, tmp_path, output):
    payments = build_tables()["installments"].sort_by("sk_id_curr")
    source_dir = tmp_path / "installments.parquet"
    for name, rows in (("first", payments[1:]), ("second", payments[:1])):
        write_tables(source_dir, {name: rows})
        features.stream_installment_features(spark, str(tmp_path), output)
    _, change_path = Store(spark, output).paths()["installments_features"]
    assert spark.read.parquet(change_path).count() == 1


def test_polling_stream_picks_up_new_files_while_running(spark, tmp_path, output):
    tables = build_tables()
    statements = tables.pop("credit_card")
    source_dir = tmp_path / "credit_card.parquet"
    folder = write_tables(tmp_path, tables)

    def wait_for_commit(version: int) -> None:
        deadline = time.monotonic() + 120
        while Store(spark, output).version < version:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    write_tables(source_dir, {"first": statements[:5], "_second": statements[5:]})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            profiles.stream_column_ranges, spark, folder, output, poll_seconds=1
        )
        try:
            wait_for_commit(1)
            (source_dir / "_second.parquet").rename(source_dir / "second.parquet")
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_table(future.result(), run_sql(folder, results_sql.CARD_RANGES))


def test_stream_fails_on_batch_id_mismatch_with_store(spark, awkward_folder, output):
    with Store(spark, output) as store:
        store.note(card_ranges_last_batch=5)
    with pytest.raises(Exception, match="holds batch 5, but its stream is at 0"):
        profiles.stream_column_ranges(spark, awkward_folder, output)


@pytest.mark.parametrize("streamed", STREAMS)
def test_stream_with_explicit_schema_starts_on_empty_source_dir(
    spark, tmp_path, output, streamed
):
    job, sql = STREAMS[streamed]
    tables = build_tables()
    source_table = tables.pop(streamed)
    source_dir = tmp_path / f"{streamed}.parquet"
    folder = write_tables(tmp_path, tables)
    schema = from_arrow_schema(source_table.schema, True).toDDL()
    source_dir.mkdir()
    initial_df = job(spark, folder, output, schema=schema)
    assert initial_df.count() == 0
    write_tables(source_dir, {"first": source_table})
    assert_same_table(job(spark, folder, output, schema=schema), run_sql(folder, sql))
