"""Small-file I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Returns the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A directory identified by a path or URI. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = str(root).rstrip("/")
        self._files, hadoop_path = resolve_hadoop_path(spark, self.root)
        self._base = self._files.makeQualified(hadoop_path)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def mounted_at(self) -> Path | None:
        """Returns the directory's local path, or None if it is not on the local file system."""
        uri = self._base.toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Returns the alphabetically last file name matching a glob pattern, if any."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Returns the sorted names of all files and directories matching a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def size(self, name: str) -> int:
        """Returns the size of a file or directory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def stamp(self, name: str) -> str:
        """Fingerprints a file or directory from each file's path, size and modification time."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        agg_exprs = "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        n_files, digest = reader.load(self.path(name)).selectExpr(*agg_exprs).first()
        return f"{self._at(name)}:{n_files}:{digest}"

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> bool:
        """Creates a JSON file atomically. Returns False if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        return not self.exists(name) and self._files.rename(temp_path, self._at(name))

    def _at(self, name: str):
        return self._base.suffix(f"/{name}")
