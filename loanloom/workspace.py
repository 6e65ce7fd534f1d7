"""Intermediate tables in the folder that all executors share, ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import StoreError
from loanloom.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Fallback for local sessions started without a checkpoint directory.
LOCAL_FOLDER_SETTING = "spark.loanloom.localFolder"

_written_in_scope: ContextVar[list[str]] = ContextVar("written_in_scope")


def get_shared_folder(spark: SparkSession) -> str | None:
    """Return the directory configured for intermediate tables, if any."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get(LOCAL_FOLDER_SETTING, None)
    )


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    shared_dir = get_shared_folder(spark)
    if not shared_dir:
        raise StoreError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{shared_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, outlives_job: bool = False) -> DataFrame:
    """Write ``df`` to a new work directory and read it back, so it survives executor loss.

    Set ``outlives_job`` to skip cleanup when the job's result still depends on these files.
    """
    path = new_work_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    if not outlives_job:
        _written_in_scope.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary directories that ``materialize`` created in this scope."""
    written_paths: list[str] = []
    token = _written_in_scope.set(written_paths)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        _remove_folders(spark, written_paths)


def remove_earlier_tables(spark: SparkSession) -> None:
    """Delete all but the latest temporary table that ``materialize`` wrote in the current scope."""
    written_paths = _written_in_scope.get([])
    _remove_folders(spark, written_paths[:-1])
    del written_paths[:-1]


def _remove_folders(spark: SparkSession, work_dirs: list[str]) -> None:
    for work_dir in work_dirs:
        file_system, path = resolve_hadoop_path(spark, work_dir)
        file_system.delete(path, True)
