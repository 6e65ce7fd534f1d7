"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re
from dataclasses import replace

import pytest

from loanloom.jobs import JOB_SETTINGS, default_settings
from loanloom.plans import audits, summaries
from loanloom.plans.history import roll_up_history
from loanloom.sources import deliveries
from loanloom.sources.tables import read_tables
from loanloom.workspace import materialize
from tests.support import data_folder, get_query_plan, rows


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.001")


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_rollup_uses_one_scan_and_one_shuffle_with_partial_aggregation(spark, folder):
    plan = get_query_plan(roll_up_history(read_tables(spark, folder), "pos_cash").rows)
    assert [
        op for op in get_plan_operators(plan) if op not in ("Filter", "Project")
    ] == [*("Scan", "HashAggregate", "Exchange", "HashAggregate", "AdaptiveSparkPlan")]
    assert "file_pos" not in plan and "months_balance" not in plan


def test_scans_prune_unused_columns(spark, folder):
    assert "ReadSchema: struct<target:bigint>" in get_query_plan(
        summaries.class_balance(spark, folder)
    )
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(audits.key_integrity(spark, folder))
    )
    assert all(re.fullmatch(r"sk_id_\w+:bigint", schema) for schema in schemas)


def test_job_preserves_session_config(spark, folder):
    config_key = next(iter(JOB_SETTINGS))
    with default_settings(spark, {config_key: "77"}):
        original_config = spark.conf.getAll
        summaries.class_balance(spark, folder)
        assert (
            spark.conf.getAll == original_config and original_config[config_key] == "77"
        )


def test_shuffles_only_duplicate_and_large_files_for_parsing(table, monkeypatch):
    monkeypatch.setattr(deliveries, "MAX_UNSHUFFLED_BYTES", 9)
    input_rows = [
        (1, b"a\nsmall"),
        (2, b"a\ntwice"),
        (2, b"a\ntwice"),
        (3, b"a\nrather large"),
    ]
    files_df = table("file_id bigint, content binary", *input_rows).coalesce(1)
    files_df = materialize(
        files_df.selectExpr("*", "'f' AS feed", "0 AS received_at"), "files"
    )
    chunks_df = deliveries.deduplicate_and_chunk_files(files_df)
    unshuffled_plan, shuffled_plan = (
        get_query_plan(chunks_df).split("\n\n")[0].split("\n   +- ")
    )
    assert (
        "Sort" not in unshuffled_plan
        and "Exchange" not in unshuffled_plan.split("Scan parquet")[0]
    )
    assert "Exchange" in shuffled_plan.split("Scan parquet")[0]
    partition_flags_df = chunks_df.selectExpr("file_id", "spark_partition_id() = 0")
    assert rows(partition_flags_df) == [(1, True), (2, False), (3, False)]
