from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from loanloom.errors import MissingInputError, StoreError
from loanloom.session import prepare_session, run_concurrently
from loanloom.sources.store import MAX_CHANGE_PARTS, Store
from loanloom.workspace import (
    intermediate_tables,
    materialize,
    new_work_folder,
    remove_earlier_tables,
)
from tests.support import SimulatedJobFailure, rows

KEY_VALUE_SCHEMA = "k int, v string"


def test_writes_are_committed_atomically(spark, table, output):
    with Store(spark, output) as store:
        store.write("a", table(KEY_VALUE_SCHEMA, (1, "old")))
    with pytest.raises(SimulatedJobFailure), Store(spark, output) as store:
        store.write("a", table(KEY_VALUE_SCHEMA, (1, "new")))
        store.write("b", table(KEY_VALUE_SCHEMA))
        raise SimulatedJobFailure

    reopened_store = Store(spark, output)
    assert rows(reopened_store.read("a")) == [(1, "old")]
    with pytest.raises(MissingInputError, match="no table b"):
        reopened_store.read("b")


def test_previous_snapshot_remains_readable_after_overwrite(spark, table, output):
    with Store(spark, output) as store:
        snapshot_df = store.write("a", table(KEY_VALUE_SCHEMA, (1, "old")))
    with Store(spark, output) as store:
        store.write("a", table(KEY_VALUE_SCHEMA, (2, "new")))
    assert rows(snapshot_df) == [(1, "old")]
    assert rows(Store(spark, output).read("a")) == [(2, "new")]


def test_conflicting_commit_is_rejected(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit()
    with pytest.raises(StoreError, match="another job"):
        second_writer.commit()


@pytest.mark.parametrize(("n_others", "rewritten"), [(0, True), (20_000, False)])
def test_upserts_replace_rows_by_key_and_are_compacted(
    spark, table, output, n_others, rewritten
):
    store = Store(spark, output)
    other_rows = [(-1 - n, None) for n in range(n_others)]
    store.write(
        "a",
        table(
            KEY_VALUE_SCHEMA,
            (0, "twin"),
            (0, "twin"),
            (1, "twin"),
            (1, "twin"),
            *other_rows,
        ),
    )
    (base_path,), latest_by_key = store.paths()["a"], {}
    for i in range(MAX_CHANGE_PARTS + 2):
        key = 1 + i % 3
        latest_by_key[key] = f"change {i}"
        store.upsert("a", table(KEY_VALUE_SCHEMA, (key, latest_by_key[key])), ["k"])
        assert rows(store.read("a").filter("k >= 0")) == [(0, "twin")] * 2 + sorted(
            latest_by_key.items()
        )
    assert store.read("a").count() == n_others + 5
    assert (
        len(store.paths()["a"]) <= 3
        and (base_path not in store.paths()["a"]) == rewritten
    )


def test_upsert_rejects_schema_mismatch(spark, table, output):
    store = Store(spark, output)
    store.write("a", table(KEY_VALUE_SCHEMA))
    with pytest.raises(StoreError, match="holds struct<k:int,v:string>"):
        store.upsert("a", table("k bigint, v string"), ["k"])


def test_append_routed_writes_all_target_tables_including_empty_ones(
    spark, table, output
):
    store = Store(spark, output)
    routes = {"low": ["k"], "high": ["v", "k"], "unused": ["v"]}
    for _ in range(2):
        store.append_routed(
            table(KEY_VALUE_SCHEMA, (1, "a"), (9, "b")),
            "IF(k < 5, 'low', 'high')",
            routes,
        )
    assert [rows(store.read(name)) for name in routes] == [
        [(1,)] * 2,
        [("b", 9)] * 2,
        [],
    ]


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert Store(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_work_folder(spark, "x") != new_work_folder(spark, "x")


def test_cleanup_removes_only_intermediate_tables_created_in_scope(spark, table):
    def write_intermediate() -> Path:
        (file_uri,) = materialize(table(KEY_VALUE_SCHEMA, (1, "a")), "x").inputFiles()
        return Path(urlparse(file_uri).path)

    unscoped_path = write_intermediate()
    with intermediate_tables(spark):
        scoped_paths = run_concurrently(spark, write_intermediate, write_intermediate)
        with Store(spark) as store:
            stored_df = store.write("a", table(KEY_VALUE_SCHEMA, (1, "a")))
        assert all(path.exists() for path in scoped_paths)
        latest_path = write_intermediate()
        remove_earlier_tables(spark)
        assert latest_path.exists() and not any(
            path.parent.exists() for path in scoped_paths
        )
    assert not latest_path.parent.exists()
    assert unscoped_path.exists() and stored_df.count() == 1


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    prepare_session(cluster_session)
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_session, "x")


def test_repeated_appends_are_compacted(spark, table, output, monkeypatch):
    monkeypatch.setattr("loanloom.sources.store.MAX_APPENDED_PARTS", 3)
    store = Store(spark, output)
    for key in range(7):
        assert rows(store.append("a", table(KEY_VALUE_SCHEMA, (key, "v")))) == [
            (key, "v")
        ]
    assert rows(store.read("a")) == [(key, "v") for key in range(7)]
    assert len(store.paths()["a"]) <= 3


def test_bucketed_table_supports_full_scan_and_key_lookup_after_upserts(
    spark, table, output
):
    store = Store(spark, output)
    store.write(
        "a",
        table(KEY_VALUE_SCHEMA, (None, "none"), *((key, "old") for key in range(20))),
        "k",
    )
    store.upsert("a", table(KEY_VALUE_SCHEMA, (3, "new"), (30, "new")), ["k"])
    store.upsert("a", table(KEY_VALUE_SCHEMA), ["k"])
    lookup_keys_df = table("k bigint", (3,), (4,), (30,), (99,))
    assert rows(store.read("a", lookup_keys_df)) == [
        (3, "new"),
        (4, "old"),
        (30, "new"),
    ]
    assert rows(store.read("a", table("k int"))) == [] and store.read("a").count() == 22
