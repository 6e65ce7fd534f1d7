"""Ingest CSV deliveries, one per row with ``file_id``, ``feed``, ``received_at`` and ``content``.

Deliveries are deduplicated on ``file_id``, so each file is ingested once.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions import csv_text
from loanloom.functions.sql_text import quoted, text
from loanloom.operators.frames import aggregate
from loanloom.operators.inference import infer_types
from loanloom.operators.joins import anti_join
from loanloom.session import run_concurrently
from loanloom.sources.store import Store

DELIVERIES = "csv_files"
# Rejection causes in priority order. An invalid record is assigned the first one that applies.
REJECTION_CAUSES = ("wrong_length", "missing_id", "bad_value")
# Record ordering columns. Later records take precedence over earlier ones.
RECORD_ORDER = ("received_at", "file_id", "record_no")
QUARANTINE_COLUMNS = ("file_id", "record_no", "cause", "record")

# Large files are split into chunks for parallel parsing. Streaming state tracks the chunks
# already loaded, so these values must not change while a checkpoint is in use.
MIN_CHUNK_RECORDS = 5_000
MAX_CHUNKS_PER_FILE = 128
# Files up to this size are parsed by the task that reads them, without a shuffle.
MAX_UNSHUFFLED_BYTES = 1 << 20
# Maximum number of duplicate file IDs to broadcast. Above this limit, all files are shuffled.
MAX_DUPLICATE_FILES = 1_000_000


@dataclass(frozen=True)
class Feed:
    """A CSV feed and its schema. The first field is the record ID."""

    name: str
    fields: Mapping[str, str]

    @property
    def records_table(self) -> str:
        return f"{self.name}_records"

    @property
    def quarantine_table(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def applied_files_table(self) -> str:
        return f"{self.name}_applied_files"

    def files(self, deliveries_df: DataFrame) -> DataFrame:
        """Return this feed's deliveries, including duplicates."""
        return deliveries_df.filter(f"feed = {text(self.name)}")


CREDIT_FEED = Feed(
    "bureau",
    {
        "sk_id_bureau": "bigint",
        "sk_id_curr": "bigint",
        "credit_active": "string",
        "credit_currency": "string",
        "credit_type": "string",
        "days_credit": "bigint",
        "days_overdue": "bigint",
        "days_end_planned": "bigint",
        "days_end_actual": "bigint",
        "days_update": "bigint",
        "cnt_prolong": "bigint",
        "amt_credit": "double",
        "amt_debt": "double",
        "amt_limit": "double",
        "amt_overdue": "double",
        "amt_annuity": "double",
        "reported_on": "string",
        "disputed": "boolean",
        "reserved": "double",
        "remark": "string",
    },
)
PAYMENT_FEED = Feed(
    "installments",
    {
        "sk_id_prev": "bigint",
        "sk_id_curr": "bigint",
        "plan_version": "bigint",
        "payment_no": "bigint",
        "days_due": "bigint",
        "days_paid": "bigint",
        "amt_due": "double",
        "amt_paid": "double",
        "amt_interest": "double",
        "amt_late_fee": "double",
    },
)
FEEDS = (CREDIT_FEED, PAYMENT_FEED)


def deduplicate_and_chunk_files(deliveries_df: DataFrame) -> DataFrame:
    """Return deduplicated chunks of ``records`` with their ``start`` offset and file ``header``.

    Small files without duplicates skip the shuffle. The rest go through a single shuffle that
    both drops duplicates and distributes large files across tasks. Streaming queries shuffle all
    files because the deduplication state must track every one.
    """
    if not deliveries_df.isStreaming:
        duplicates_df = deliveries_df.groupBy("file_id").count().filter("count > 1")
        if duplicates_df.count() <= MAX_DUPLICATE_FILES:
            files_df = deliveries_df.join(F.broadcast(duplicates_df), "file_id", "left")
            skip_shuffle = (
                f"count IS NULL AND octet_length(content) <= {MAX_UNSHUFFLED_BYTES}"
            )
            shuffled_df = _split_into_chunks(
                files_df.filter(f"NOT ({skip_shuffle})")
            ).dropDuplicates(["file_id", "start"])
            return _split_into_chunks(files_df.filter(skip_shuffle)).unionByName(
                shuffled_df
            )
    return _split_into_chunks(deliveries_df).dropDuplicates(["file_id", "start"])


def _split_into_chunks(deliveries_df: DataFrame) -> DataFrame:
    id_columns = ("feed", "received_at", "file_id")
    chunk_size = f"greatest({MIN_CHUNK_RECORDS}, int(size(records) div {MAX_CHUNKS_PER_FILE}) + 1)"
    chunks_expr = f"""transform(
        sequence(0, greatest(size(records) - 1, 0), {chunk_size}),
        first -> struct(first AS start, get(records, 0) AS header,
                        slice(records, first + 1, {chunk_size}) AS records))"""
    files_df = deliveries_df.selectExpr(
        *id_columns, f"{csv_text.records('string(content)')} AS records"
    )
    return files_df.selectExpr(*id_columns, f"inline({chunks_expr})")


def _explode_records(chunks_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``record`` with its ``fields`` and ``record_no`` (0 for the header)."""
    records_df = chunks_df.selectExpr(
        *columns, "start", "posexplode(records) AS (place, record)"
    )
    fields_expr = csv_text.fields("record")
    return records_df.selectExpr(
        "*", "bigint(start + place) AS record_no", f"{fields_expr} AS fields"
    )


def count_lines(deliveries_df: DataFrame) -> DataFrame:
    """Count physical lines per file, deduplicating afterwards to avoid shuffling file content."""
    line_count_expr = csv_text.physical_lines("content")
    return deliveries_df.selectExpr(
        "file_id", "feed", f"{line_count_expr} AS n_lines"
    ).distinct()


def parse_records(chunks_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each record into a typed row, numbered from 1 after the file's header.

    ``cause`` is null for valid records. Invalid records also keep their raw text in ``record``.
    """
    records_df = _explode_records(chunks_df, "received_at", "file_id").filter(
        "record_no > 0"
    )
    value_exprs, parse_failures = [], []
    for index, (name, data_type) in enumerate(feed.fields.items()):
        field_expr = f"get(fields, {index})"
        value_exprs.append(
            f"{csv_text.parsed(field_expr, data_type)} AS {quoted(name)}"
        )
        parse_failures.append(
            f"({quoted(name)} IS NULL AND NOT {csv_text.is_missing(field_expr)})"
        )
    rejection_rules = (
        f"size(fields) != {len(feed.fields)}",
        csv_text.is_missing("fields[0]"),
        " OR ".join(parse_failures),
    )
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{cause}'"
        for cause, rule in zip(REJECTION_CAUSES, rejection_rules)
    )
    return (
        records_df.selectExpr(*RECORD_ORDER, "record", "fields", *value_exprs)
        .selectExpr("*", f"CASE {when_clauses} END AS cause")
        .selectExpr(
            *RECORD_ORDER,
            *map(quoted, feed.fields),
            "cause",
            "IF(cause IS NULL, NULL, record) AS record",
        )
    )


def load_records(store: Store, chunks_df: DataFrame, feed: Feed) -> DataFrame:
    """Append valid records to the feed's records table and invalid ones to its quarantine table.

    Files are parsed once for both outputs. Returns the appended valid records.
    """
    route_expr = (
        f"IF(cause IS NULL, {text(feed.records_table)}, {text(feed.quarantine_table)})"
    )
    columns_by_table = {
        feed.records_table: [*RECORD_ORDER, *feed.fields],
        feed.quarantine_table: QUARANTINE_COLUMNS,
    }
    return store.append_routed(
        parse_records(chunks_df, feed), route_expr, columns_by_table
    )[feed.records_table]


def get_unapplied_files(
    store: Store, deliveries_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the feed's deliveries that have not yet been applied to the store."""
    if feed.applied_files_table not in store:
        return feed.files(deliveries_df)
    return anti_join(
        feed.files(deliveries_df), store.read(feed.applied_files_table), "file_id"
    )


def is_up_to_date(store: Store, deliveries_df: DataFrame, feed: Feed) -> bool:
    """Return whether the feed has been loaded before and has no unapplied files."""
    return (
        feed.applied_files_table in store
        and get_unapplied_files(store, deliveries_df, feed).isEmpty()
    )


def load_new_files(store: Store, deliveries_df: DataFrame, feed: Feed) -> DataFrame:
    """Load unapplied files into the store and return their valid records.

    Files are marked as applied in the same commit as the caller's downstream writes, so an
    interrupted run can neither lose a file nor apply it twice.
    """
    new_files_df = get_unapplied_files(store, deliveries_df, feed)
    applied_df = new_files_df.select("file_id", "received_at").distinct()
    valid_df, _ = run_concurrently(
        store.spark,
        lambda: load_records(store, deduplicate_and_chunk_files(new_files_df), feed),
        lambda: store.append(feed.applied_files_table, applied_df),
    )
    return valid_df


def summarize_records(deliveries_df: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid records, plus a null-``cause`` row per file with its valid count in ``n``."""
    records_df = parse_records(
        deduplicate_and_chunk_files(feed.files(deliveries_df)), feed
    ).selectExpr(
        "file_id", "IF(cause IS NULL, NULL, record_no) AS record_no", "cause", "record"
    )
    return aggregate(records_df, QUARANTINE_COLUMNS, "count(*) AS n")


def count_by_cause(deliveries_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Count each file's deliveries, total records, rejections by cause and valid records."""
    conditions = {
        "n_records": "true",
        **{f"n_{cause}": f"cause = '{cause}'" for cause in REJECTION_CAUSES},
        "n_sound": "cause IS NULL",
    }
    sum_exprs = (
        f"sum(IF({condition}, n, 0)) AS {name}"
        for name, condition in conditions.items()
    )
    files_df = aggregate(deliveries_df, ["file_id", "feed"], "count(*) AS n_deliveries")
    counts_df = aggregate(summary_df, ["file_id"], *sum_exprs)
    return files_df.join(counts_df, "file_id", "left").fillna(0, list(conditions))


def infer_feed_types(deliveries_df: DataFrame) -> DataFrame:
    """Infer each feed's column types from all records whose field count matches the header."""
    chunks_df = deduplicate_and_chunk_files(deliveries_df).selectExpr(
        "*", f"{csv_text.fields('header')} AS names"
    )
    records_df = _explode_records(chunks_df, "feed", "names")
    fields_df = records_df.selectExpr(
        "*",
        "posexplode(IF(size(fields) = size(names), fields, NULL)) AS (index, field)",
    ).selectExpr(
        "feed",
        "names[index] AS column_name",
        "index + 1 AS position",
        "IF(record_no = 0, NULL, field) AS field",
    )
    return infer_types(fields_df, ["feed", "column_name", "position"])
