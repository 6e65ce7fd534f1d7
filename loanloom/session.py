"""Spark session setup and helpers for running independent steps concurrently."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from loanloom.workspace import LOCAL_FOLDER_SETTING, get_shared_folder

T = TypeVar("T")

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job compiles a few hundred classes, and streaming queries reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for the CLI and tests. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("loanloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Create a temporary work folder in local mode, unless a shared folder is configured.

    The folder is removed at interpreter exit. Cluster sessions are left unchanged.
    """
    if spark.sparkContext.master.partition("[")[0] == "local" and not get_shared_folder(
        spark
    ):
        temp_dir = tempfile.mkdtemp(prefix="loanloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.conf.set(LOCAL_FOLDER_SETTING, temp_dir)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. If a step fails, its error is raised after the rest finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], T]
) -> dict[str, T]:
    """Call ``func(name)`` concurrently for each name and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(func, name) for name in names)))
    )
