"""Test that small incremental updates read only the affected buckets.

The tests corrupt all other buckets, so reading any of them fails.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from loanloom.plans import history, matrix_sql, refresh, refresh_sql
from loanloom.sources.deliveries import CREDIT_FEED, PAYMENT_FEED
from loanloom.sources.store import BUCKET, BUCKETS_SETTING
from loanloom.streaming import features, results_sql
from tests.awkward_tables import build_tables, write_tables
from tests.support import assert_same_table, run_sql
from tests.test_deliveries import credit, make_delivery

N_BUCKETS = 8


@pytest.fixture(autouse=True)
def fixed_buckets(spark):
    spark.conf.set(BUCKETS_SETTING, N_BUCKETS)
    yield
    spark.conf.unset(BUCKETS_SETTING)


@contextmanager
def only_buckets_of(spark, folder: str, *keys: int) -> Iterator[None]:
    buckets_df = spark.sql(
        f"SELECT {', '.join(f'pmod(hash({key}L), {N_BUCKETS})' for key in keys)}"
    )
    allowed_dirs = {f"{BUCKET}={bucket}" for bucket in buckets_df.first()}
    files = [
        f
        for f in Path(folder).rglob(f"{BUCKET}=*/*.parquet")
        if f.parent.name not in allowed_dirs
    ]
    original_contents = {file: file.read_bytes() for file in files}
    assert len({file.parent.name for file in files}) >= N_BUCKETS // 2
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_new_credit_report_and_payment_read_only_affected_buckets(
    spark, tmp_path, output
):
    files = [make_delivery(1, CREDIT_FEED, 1, credit(1, 58, "A"))]
    tables = {**build_tables(), "csv_files": pa.Table.from_pylist(files)}
    folder = write_tables(tmp_path / "input", tables)
    refresh.training_matrix_refresh(spark, folder, output)

    files.append(make_delivery(2, CREDIT_FEED, 2, credit(1, 58, "a")))
    files.append(make_delivery(3, PAYMENT_FEED, 3, "100,58,1,1,-5,-5,10,10,1,0"))
    write_tables(tmp_path / "input", {"csv_files": pa.Table.from_pylist(files)})
    with only_buckets_of(spark, output, 1, 58):
        result_df = refresh.training_matrix_refresh(spark, folder, output)
    assert_same_table(result_df, run_sql(folder, refresh_sql.REFRESHED_TRAINING_MATRIX))


def test_new_monthly_status_reads_only_affected_buckets(spark, tmp_path, output):
    tables = build_tables()
    balances = tables.pop("bureau_balance")
    source_dir = tmp_path / "input/bureau_balance.parquet"
    new_rows = [{"sk_id_bureau": 1, "sk_id_curr": 58, "status": "New"}]
    credits = [
        tables["bureau"],
        pa.Table.from_pylist(new_rows, tables["bureau"].schema),
    ]
    folder = write_tables(
        tmp_path / "input", {**tables, "bureau": pa.concat_tables(credits)}
    )
    write_tables(source_dir, {"first": balances})
    features.stream_bureau_status_features(spark, folder, output)

    write_tables(
        source_dir, {"second": pa.Table.from_pylist(new_rows, balances.schema)}
    )
    with only_buckets_of(spark, output, 1, 58):
        result_df = features.stream_bureau_status_features(spark, folder, output)
    assert_same_table(result_df, run_sql(folder, results_sql.MEAN_STATUS_SHARES))


def test_new_applicant_reads_only_affected_bucket(spark, tmp_path, output):
    tables = build_tables()
    applicants = tables.pop("application_test")
    source_dir = tmp_path / "input/application_test.parquet"
    folder = write_tables(tmp_path / "input", tables)
    write_tables(source_dir, {"first": applicants[1:]})
    features.stream_applicant_features(spark, folder, output)

    write_tables(source_dir, {"second": applicants[:1]})
    with only_buckets_of(spark, output, pc.first(applicants["sk_id_curr"]).as_py()):
        result_df = features.stream_applicant_features(spark, folder, output)
    assert_same_table(result_df, run_sql(folder, matrix_sql.SCORING_MATRIX))


@pytest.mark.parametrize(
    "job", [refresh.bureau_upsert, refresh.installment_features_refresh]
)
def test_rerun_without_new_files_writes_nothing(spark, awkward_folder, output, job):
    job(spark, awkward_folder, output)
    paths_before = sorted(Path(output).rglob("*"))
    job(spark, awkward_folder, output)
    assert sorted(Path(output).rglob("*")) == paths_before


def test_stored_payment_rollup_can_be_refreshed(spark, awkward_folder, output):
    history.installment_features(spark, awkward_folder, output)
    refreshed_df = refresh.installment_features_refresh(spark, awkward_folder, output)
    assert_same_table(
        refreshed_df, run_sql(awkward_folder, refresh_sql.REFRESHED_PAYMENT_FEATURES)
    )
