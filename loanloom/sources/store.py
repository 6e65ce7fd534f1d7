"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes the old table before the new one is complete. Instead, each
write goes to a new subfolder, and a small JSON manifest, written last, lists the current ones::

    <root>/<table>/<id>/part-*.parquet
    <root>/_commits/00000001.json

An interrupted job leaves the last commit readable. Nothing is ever deleted.

Tables used for key lookups are partitioned by a hash bucket of the lookup key.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.errors import MissingInputError, StoreError
from loanloom.files import Folder
from loanloom.functions.sql_text import quoted
from loanloom.operators.columns import select_columns
from loanloom.operators.features import Feature, FeatureTable
from loanloom.operators.frames import create_local_dataframe, union_all
from loanloom.operators.joins import semi_join, anti_join
from loanloom.sources.products import write_product
from loanloom.workspace import new_work_folder

log = logging.getLogger(__name__)

# Beyond this many upserts, the change parts are compacted to keep reads cheap. The base part is
# rewritten only when the changes exceed this fraction of its size.
MAX_CHANGE_PARTS = 8
MAX_CHANGE_RATIO = 0.25
# Beyond this many appended parts, the smaller half is compacted to keep commit manifests small.
MAX_APPENDED_PARTS = 64

# The number of buckets for a new table. Defaults to roughly one per core.
BUCKETS_SETTING = "spark.loanloom.buckets"
BUCKET = "key_bucket"


@dataclass(frozen=True)
class _TableEntry:
    """A table's manifest entry. If it has a key, later parts replace earlier rows with that key."""

    schema: str
    parts: Sequence[str]
    key: Sequence[str] = ()
    features: Sequence[dict] = ()
    bucket_by: str | None = None
    n_buckets: int = 1

    @property
    def bucket(self) -> str:
        """The bucket SQL expression. Uses the shuffle hash, so buckets align with key partitions."""
        data_type = _parse_schema(self.schema)[self.bucket_by].dataType.simpleString()
        return f"pmod(hash(CAST({quoted(self.bucket_by)} AS {data_type})), {self.n_buckets}) AS {BUCKET}"


class Store:
    """The tables and run report in an output folder. Supports one writer at a time.

    Writes are visible to this instance immediately, and to other readers after ``commit``. As a
    context manager, it commits when the block exits without an error. If ``root`` is omitted, it
    uses a new folder under the session's shared work folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_work_folder(spark, "output"))
        self.root = self.folder.root
        latest_commit = self.folder.last_match("_commits/*.json")
        manifest = (
            self.folder.read_json(f"_commits/{latest_commit}") if latest_commit else {}
        )
        self.version: int = manifest.get("version", 0)
        self.report: dict[str, Any] = manifest.get("report", {})
        self._tables = {
            name: _TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __enter__(self) -> "Store":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self) -> dict[str, list[str]]:
        """Return the current Parquet folder paths for each table."""
        return {
            name: list(map(self.folder.path, e.parts))
            for name, e in self._tables.items()
        }

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by the single-column ``keys_df``.

        If the table is bucketed by that column, only the matching buckets are scanned.
        """
        entry, buckets = self._entry(name), None
        if keys_df is not None and keys_df.columns == [entry.bucket_by]:
            buckets = [
                bucket
                for (bucket,) in keys_df.selectExpr(entry.bucket).distinct().collect()
            ]
        df = self._scan(entry, entry.parts[:1] if entry.key else entry.parts, buckets)
        if entry.key:
            df = anti_join(df, self._scan(entry, entry.parts[1:], buckets), *entry.key)
            df = df.unionByName(self._changes(entry, buckets))
        return df if keys_df is None else semi_join(df, keys_df, *keys_df.columns)

    def read_features(
        self, name: str, keys_df: DataFrame | None = None
    ) -> FeatureTable:
        return FeatureTable(self.read(name, keys_df), self.features(name))

    def features(self, name: str) -> list[Feature]:
        return [Feature(**feature) for feature in self._entry(name).features]

    def write(
        self, name: str, df: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table and return its contents.

        When bucketing, ``df`` should already be shuffled by ``bucket_by`` to avoid many small files.
        """
        entry = _TableEntry(df.schema.json(), [])
        if bucket_by:
            entry = replace(
                entry, bucket_by=bucket_by, n_buckets=_bucket_count(self.spark)
            )
        self._tables[name] = replace(entry, parts=[self._write_part(name, entry, df)])
        return self.read(name)

    def write_features(
        self, name: str, table: FeatureTable, bucket_by: str | None = None
    ) -> FeatureTable:
        """Create or replace a feature table, preserving the exact feature names in its metadata."""
        df = self.write(name, table.rows, bucket_by)
        self._tables[name] = replace(
            self._tables[name], features=list(map(asdict, table.features))
        )
        return table.with_rows(df)

    def write_product(self, name: str, nested_df: DataFrame) -> DataFrame:
        """Create or replace a table by flattening a nested join. Requires a mounted folder."""
        part = _new_part_path(name)
        schema = write_product(nested_df, self.folder.mounted_at() / part)
        self._tables[name] = _TableEntry(schema.json(), [part])
        return self.read(name)

    def write_metadata(
        self, name: str, rows: Iterable[Sequence], schema: str
    ) -> DataFrame:
        """Create or replace a small table as a single file, preserving row order."""
        return self.write(
            name, create_local_dataframe(self.spark, rows, schema).coalesce(1)
        )

    def new_path(self, name: str) -> str:
        """Return a unique subfolder path for a non-table output."""
        return self.folder.path(_new_part_path(name))

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header, record the path in the report, and read it back."""
        path = self.new_path(name)
        df.write.csv(path, header=True)
        self.note(**{name: path})
        return self.spark.read.csv(path, df.schema, header=True)

    def reuse_or_write(
        self,
        name: str,
        fingerprints: Sequence[str],
        build: Callable[[], FeatureTable],
        bucket_by: str,
    ) -> FeatureTable:
        """Reuse a feature table written by an earlier run, even an interrupted one, or build it.

        ``fingerprints`` must cover all of the table's dependencies; any change triggers a rebuild.
        """
        digest = hashlib.sha256(json.dumps(fingerprints).encode()).hexdigest()[:16]
        success_marker = f"{name}/_finished-{digest}.json"
        if self.folder.exists(success_marker):
            entry = _TableEntry(**self.folder.read_json(success_marker))
            if all(map(self.folder.exists, entry.parts)):
                log.info("reusing the finished table %s", name)
                self._tables[name] = entry
                return self.read_features(name)
        table = self.write_features(name, build(), bucket_by)
        self.folder.create_json(success_marker, asdict(self._tables[name]))
        return table

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows."""
        part = self._write_part(name, self._entry_to_extend(name, df.schema), df)
        return self._add_parts(name, df.schema, [part])

    def append_routed(
        self,
        df: DataFrame,
        route_expr: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``route_expr``, in a single pass.

        ``columns_by_table`` lists each table's columns. Returns the appended rows keyed by table.
        """
        routed_path = _new_part_path("routed")
        routed_df = df.selectExpr("*", f"{route_expr} AS routed_to")
        routed_df.write.partitionBy("routed_to").parquet(self.folder.path(routed_path))
        appended = {}
        for name, columns in columns_by_table.items():
            parts = list(
                filter(self.folder.exists, [f"{routed_path}/routed_to={name}"])
            )
            appended[name] = self._add_parts(
                name, select_columns(df, columns).schema, parts
            )
        return appended

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Upsert rows on ``key_columns`` and return the upserted rows.

        ``df`` must have unique, non-null keys. Only its rows are written, so the cost scales with
        the size of the change, not of the table. ``bucket_by`` applies only to new tables.
        """
        if name not in self:
            return self.write(name, df, bucket_by)
        entry = self._entry_to_extend(name, df.schema)
        part = self._write_part(name, entry, df)
        self._tables[name] = replace(entry, parts=[*entry.parts, part], key=key_columns)
        if len(entry.parts) > MAX_CHANGE_PARTS:
            self._fold_changes(name)
        return self._scan(entry, [part])

    def start_over(self) -> None:
        """Reset the store so that the next commit excludes the existing tables and report."""
        self._tables, self.report = {}, {}

    def note(self, **metadata: Any) -> None:
        """Log run metadata and add it to ``report``."""
        for name, value in metadata.items():
            log.info("%s: %s", name, json.dumps(value))
        self.report.update(metadata)

    def commit(self) -> None:
        """Atomically publish all writes since the last commit."""
        version = self.version + 1
        tables = {name: asdict(entry) for name, entry in sorted(self._tables.items())}
        manifest = {"version": version, "report": self.report, "tables": tables}
        if not self.folder.create_json(f"_commits/{version:08d}.json", manifest):
            raise StoreError(
                f"another job has written to {self.root} meanwhile; run again"
            )
        self.version = version

    def _fold_changes(self, name: str) -> None:
        entry = self._tables[name]
        base_part, *change_parts = entry.parts
        if sum(
            map(self.folder.size, change_parts)
        ) > MAX_CHANGE_RATIO * self.folder.size(base_part):
            new_base_part = self._write_part(name, entry, self.read(name))
            self._tables[name] = replace(entry, parts=[new_base_part], key=())
        else:
            compacted_part = self._write_part(name, entry, self._changes(entry))
            self._tables[name] = replace(entry, parts=[base_part, compacted_part])

    def _changes(
        self, entry: _TableEntry, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the latest upserted row for each changed key."""
        change_dfs = [self._scan(entry, [part], buckets) for part in entry.parts[1:]]
        if len(change_dfs) == 1:
            return change_dfs[0]
        combined_df = union_all(
            df.selectExpr("*", f"{i} AS _upsert") for i, df in enumerate(change_dfs)
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*entry.key).orderBy(F.desc("_upsert"))
        )
        return (
            combined_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", "_upsert")
        )

    def _entry(self, name: str) -> _TableEntry:
        if name not in self:
            raise MissingInputError(f"{self.root} holds no table {name}")
        return self._tables[name]

    def _entry_to_extend(self, name: str, schema: StructType) -> _TableEntry:
        entry = self._tables.get(name, _TableEntry(schema.json(), []))
        stored_schema = _parse_schema(entry.schema).simpleString()
        new_schema = schema.simpleString()
        if stored_schema != new_schema:
            raise StoreError(
                f"the table {name} in {self.root} holds {stored_schema}, not {new_schema}"
            )
        return entry

    def _write_part(self, name: str, entry: _TableEntry, df: DataFrame) -> str:
        part, writer = _new_part_path(name), df.write
        if entry.bucket_by:
            writer = df.selectExpr("*", entry.bucket).write.partitionBy(BUCKET)
        writer.parquet(self.folder.path(part))
        return part

    def _add_parts(
        self, name: str, schema: StructType, new_parts: Sequence[str]
    ) -> DataFrame:
        entry = self._entry_to_extend(name, schema)
        parts = [*entry.parts, *new_parts]
        if len(parts) > MAX_APPENDED_PARTS:
            parts.sort(key=self.folder.size, reverse=True)
            to_compact = slice(len(parts) // 2, None)
            parts[to_compact] = [
                self._write_part(name, entry, self._scan(entry, parts[to_compact]))
            ]
        self._tables[name] = replace(entry, parts=parts)
        return self._scan(entry, new_parts)

    def _scan(
        self,
        entry: _TableEntry,
        parts: Sequence[str],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        schema = _parse_schema(entry.schema)
        paths = map(self.folder.path, parts)
        if not entry.bucket_by:
            return self.spark.read.schema(schema).parquet(*paths)
        df = union_all(
            map(self.spark.read.schema(schema.add(BUCKET, "integer")).parquet, paths)
        )
        return (df if buckets is None else df.filter(F.col(BUCKET).isin(buckets))).drop(
            BUCKET
        )


def _bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, or roughly one bucket per core.

    The default prefers a divisor of the shuffle partition count, so each partition maps to one bucket.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default = next(
        (n for n in range(n_cores, n_cores // 2, -1) if n_partitions % n == 0), n_cores
    )
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def _new_part_path(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex[:12]}"
