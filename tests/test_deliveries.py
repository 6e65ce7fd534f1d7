"""Tests for file ingestion: quarantining, and interrupted, replayed or out-of-order updates."""

from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from loanloom.jobs import default_settings
from loanloom.operators.features import Feature, FeatureTable
from loanloom.plans import matrix, matrix_sql, refresh, refresh_sql
from loanloom.session import task_count
from loanloom.sources.deliveries import CREDIT_FEED, PAYMENT_FEED
from loanloom.sources.store import Store
from tests.awkward_tables import build_tables, write_tables
from tests.support import assert_same_table, get_query_plan, rows, run_sql, stopped_at


def make_delivery(file_id: int, feed, day: int, *records: str) -> dict:
    return {
        "file_id": file_id,
        "feed": feed.name,
        "received_at": datetime(2031, 1, day),
        "content": "\n".join([",".join(feed.fields), *records]).encode(),
    }


def credit(credit_id: int, applicant_id: int, credit_type: str) -> str:
    return f"{credit_id},{applicant_id},A,A,{credit_type}" + "," * 15


def test_upsert_reports_inserted_and_updated_credits(spark, tmp_path, output):
    bureau = build_tables()["bureau"]
    existing_id = pc.mode(bureau["sk_id_bureau"])[0]["mode"].as_py()
    file = make_delivery(
        1, CREDIT_FEED, 1, *(credit(id_, 1, "A") for id_ in (existing_id, 1, 2, 2))
    )
    tables = {"bureau": bureau, "csv_files": pa.Table.from_pylist([file])}
    refresh.bureau_upsert(spark, write_tables(tmp_path / "input", tables), output)
    assert Store(spark, output).report == {"credits_added": 2, "credits_replaced": 1}


def test_matrix_refresh_applies_deliveries_incrementally(spark, tmp_path, output):
    input_dir = write_tables(tmp_path / "input", build_tables())
    files = []

    def add_delivery(file: dict) -> None:
        files.append(file)
        write_tables(tmp_path / "input", {"csv_files": pa.Table.from_pylist(files)})

    def refresh_and_verify() -> Store:
        result_df = refresh.training_matrix_refresh(spark, input_dir, output)
        assert_same_table(
            result_df, run_sql(input_dir, refresh_sql.REFRESHED_TRAINING_MATRIX)
        )
        return Store(spark, output)

    add_delivery(make_delivery(1, CREDIT_FEED, 5, credit(1, 58, "Boat")))
    with stopped_at(refresh, "update_matrix"):
        refresh_and_verify()
    baseline = Store(spark, output)
    assert_same_table(
        matrix.read_unpivoted_matrix(baseline),
        run_sql(input_dir, matrix_sql.TRAINING_MATRIX),
    )
    after_insert = refresh_and_verify()
    assert after_insert.report["features_added"] == ["avg_bureau_cr_typ__Boat"]

    add_delivery(make_delivery(2, PAYMENT_FEED, 6, "100,57,1,1,-5,-5,10,10,1,0"))
    paths_after_payment = refresh_and_verify().paths()
    assert paths_after_payment["matrix"][:-1] == after_insert.paths()["matrix"]
    assert spark.read.parquet(paths_after_payment["matrix"][-1]).count() == 1
    assert (
        paths_after_payment["bureau_features"]
        == after_insert.paths()["bureau_features"]
    )

    # Reassign applicant 58's only credit; a record with an older received_at must not revert it.
    add_delivery(make_delivery(3, CREDIT_FEED, 9, credit(1, 59, "A")))
    add_delivery(make_delivery(4, CREDIT_FEED, 2, credit(1, 58, "Stale")))
    after_update = refresh_and_verify()
    assert after_update.report["features_removed"] == ["avg_bureau_cr_typ__Boat"]
    assert (
        after_update.paths()["pos_cash_features"]
        == baseline.paths()["pos_cash_features"]
    )
    assert refresh_and_verify().version == after_update.version


def test_adding_category_scans_stored_matrix_once(spark, tmp_path, output, monkeypatch):
    # Synthetic deliveries for two different applicants.
    files = [
        make_delivery(1, CREDIT_FEED, 5, credit(1, 58, "Boat")),
        make_delivery(2, PAYMENT_FEED, 6, "100,57,1,1,-5,-5,10,10,1,0"),
    ]
    tables = {**build_tables(), "csv_files": pa.Table.from_pylist(files)}
    input_dir = write_tables(tmp_path / "input", tables)
    scan_counts, original_write = [], Store.write

    def count_scans_and_write(store, name, table, bucket_by=None):
        if name == "matrix" and name in store:
            scan_counts.append(get_query_plan(table).count(store.paths()[name][0]))
        return original_write(store, name, table, bucket_by)

    monkeypatch.setattr(Store, "write", count_scans_and_write)
    result_df = refresh.training_matrix_refresh(spark, input_dir, output)
    assert_same_table(
        result_df, run_sql(input_dir, refresh_sql.REFRESHED_TRAINING_MATRIX)
    )
    assert scan_counts == [1]


def test_unpivot_keeps_full_parallelism_after_label_shuffle_join(spark, output):
    store = Store(spark, output)
    applicants_df = spark.range(10_000).toDF("sk_id_curr")
    wide_matrix = FeatureTable(
        applicants_df.selectExpr("*", "1d AS x"), [Feature.of_column("x")]
    )
    store.write_features("matrix", wide_matrix)
    store.write("labels", applicants_df.selectExpr("*", "0L AS target"))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert matrix.read_unpivoted_matrix(store).rdd.getNumPartitions() == task_count(
            spark
        )
