"""What makes a function a job: its settings, its cleanup and its place on the command line."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import prepare_session
from loanloom.workspace import intermediate_tables

Job = Callable[..., DataFrame]

# Settings that hold while a job runs, unless the session has its own. None changes a result.
JOB_SETTINGS = {
    # For wide rows, whole-stage code generation makes methods that the JVM compiles late or, above
    # 8,000 bytes, never. Code generated per operator is split into small methods and runs faster.
    "spark.sql.codegen.maxFields": "32",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Indicators and shares are mostly zeros, so a small shuffle block can still be much work.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Routing rows to a table and its quarantine then needs no sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streams keep state for every applicant and file. RocksDB holds it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_JOB_PACKAGES = ("loanloom.plans", "loanloom.streaming")
_jobs: dict[str, Job] = {}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Applies those settings that the session leaves unset, and takes them back afterwards."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """The settings of the jobs. A job's result is lazy, so compute it within these too."""
    return default_settings(spark, JOB_SETTINGS)


def job(function: Job) -> Job:
    """Marks a function of a session and an input folder as an entry point.

    Its intermediate tables are removed when it returns, so its result must not depend on them.
    """

    @wraps(function)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        prepare_session(spark)
        with job_settings(spark), intermediate_tables(spark):
            return function(spark, *args, **options)

    _jobs[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every job of the library by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
