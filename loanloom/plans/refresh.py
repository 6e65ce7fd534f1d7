"""Jobs that incrementally refresh stored tables from delivered files.

Each job first initializes any base tables missing from the output folder. Deliveries are then
applied in one commit, together with the list of applied files and the quarantine. An interrupted
run leaves the previous state readable, a rerun completes the update, and no file is applied twice.

Large tables are bucketed, and an update reads only the buckets affected by its changes.
Each change set is materialized first, so Spark knows its size and broadcasts it if it is small.
A run that finds no new files writes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql_text import quoted
from loanloom.jobs import job
from loanloom.operators.aggregates import get_last_row_per_key
from loanloom.operators.columns import cast_columns, select_columns, nan_to_null
from loanloom.operators.features import Feature, FeatureTable
from loanloom.operators.frames import aggregate, union_all
from loanloom.operators.joins import semi_join, anti_join
from loanloom.operators.vocabulary import (
    Categories,
    collect_categories,
    unpivot_categoricals,
)
from loanloom.plans.history import (
    ROLLUPS,
    get_feature_table_name,
    roll_up_bureau,
    store_payment_features,
)
from loanloom.plans.matrix import store_training_run, read_unpivoted_matrix
from loanloom.plans.recipe import OWN_SOURCE, attach_histories, store_feature_list
from loanloom.session import map_concurrently, run_concurrently
from loanloom.sources.deliveries import (
    CREDIT_FEED,
    DELIVERIES,
    PAYMENT_FEED,
    RECORD_ORDER,
    is_up_to_date,
    load_new_files,
    get_unapplied_files,
)
from loanloom.sources.store import Store
from loanloom.sources.tables import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    CREDIT_ID,
    LOAN_TABLES,
    FILE_POSITION,
    read_table,
    read_tables,
    get_table_fingerprints,
)
from loanloom.workspace import materialize

PAYMENT_FEATURES = get_feature_table_name("installments")
CREDIT_FEATURES = get_feature_table_name("bureau")
# The latest delivered report for each credit, which overrides the exported rows.
CREDIT_CORRECTIONS = "bureau_corrections"
# Lookup tables: the exported rows by applicant, each row's applicant and categories by credit, and
# the current row count per category. The first matrix refresh writes them and later ones reuse them.
CREDITS_BY_APPLICANT = "bureau_by_applicant"
CREDIT_LINKS = "bureau_by_credit"
CATEGORY_COUNTS = "bureau_category_counts"

_CATEGORY_COLUMNS = list(ROLLUPS["bureau"].stems)


@job
def bureau_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upserts the most recently received report for each credit into the stored bureau table.

    A report replaces all rows of its credit, or inserts a new credit. Returns the merged table, in
    which delivered rows have a ``file_id`` and exported rows have a ``file_pos``.
    """
    deliveries = read_table(spark, input_dir, DELIVERIES)
    store = Store(spark, output_dir)
    if "bureau" not in store:
        # Cast to the feed's schema, because delivered values may not fit a downcast table.
        bureau = cast_columns(
            read_table(spark, input_dir, "bureau"), CREDIT_FEED.fields
        )
        order_types = (
            deliveries.schema["received_at"].dataType.simpleString(),
            "bigint",
            "bigint",
        )
        null_order_exprs = (
            f"CAST(NULL AS {data_type}) AS {c}"
            for c, data_type in zip(RECORD_ORDER, order_types)
        )
        with store:
            exported_credits = nan_to_null(bureau).selectExpr("*", *null_order_exprs)
            store.write(
                "bureau",
                exported_credits.hint("rebalance", CREDIT_ID),
                bucket_by=CREDIT_ID,
            )
    if not is_up_to_date(store, deliveries, CREDIT_FEED):
        with store:
            merge_credit_reports(store, load_new_files(store, deliveries, CREDIT_FEED))
    return store.read("bureau").drop("received_at", "record_no")


@job
def installment_features_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Updates the stored payment features from deliveries, without rescanning old payments.

    Sums and counts are stored alongside the means, so the result equals a full rebuild. Returns one
    row per applicant.
    """
    deliveries = read_table(spark, input_dir, DELIVERIES)
    store = Store(spark, output_dir)
    if PAYMENT_FEATURES not in store:
        with store:
            store_payment_features(store, input_dir)
    if not is_up_to_date(store, deliveries, PAYMENT_FEED):
        with store:
            add_payments(store, deliveries)
    return store.read_features(PAYMENT_FEATURES).wide(APPLICANT_ID)


@job
def training_matrix_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refreshes a stored training matrix from delivered credit reports and payments.

    If the exported tables have changed since the matrix was stored, it is rebuilt from them
    and all deliveries are reapplied. Returns one row per applicant and feature.
    """
    tables = read_tables(spark, input_dir, [*LOAN_TABLES, DELIVERIES])
    deliveries = tables.pop(DELIVERIES)
    fingerprints = get_table_fingerprints(spark, input_dir)
    store = Store(spark, output_dir)
    if "matrix" not in store or store.report.get("inputs") != fingerprints:
        with store:
            store_training_run(store, tables, fingerprints)

    feed_updates = (
        (
            CREDIT_FEED,
            lambda: apply_credit_corrections(store, tables["bureau"], deliveries),
        ),
        (PAYMENT_FEED, lambda: add_payments(store, deliveries)),
    )
    pending_updates = [
        update
        for feed, update in feed_updates
        if not get_unapplied_files(store, deliveries, feed).isEmpty()
    ]
    if pending_updates:
        with store:
            update_matrix(store, union_all(run_concurrently(spark, *pending_updates)))
    return read_unpivoted_matrix(store)


def get_latest_reports(
    new_reports: DataFrame, existing_reports: DataFrame
) -> DataFrame:
    """Returns the latest new report for each credit, unless an existing report is more recent.

    A file applied out of order therefore cannot overwrite a report that was received after it.
    """
    credit_ids = new_reports.select(CREDIT_ID).distinct()
    matched_reports = semi_join(
        select_columns(existing_reports, new_reports.columns), credit_ids, CREDIT_ID
    )
    candidates = new_reports.selectExpr("*", "true AS _new").union(
        matched_reports.selectExpr("*", "false")
    )
    return (
        get_last_row_per_key(candidates, CREDIT_ID, RECORD_ORDER)
        .filter("_new")
        .drop("_new")
    )


def merge_credit_reports(store: Store, reports: DataFrame) -> None:
    """Upserts each credit's latest report into the stored ``bureau`` table."""
    stored_credits = store.read("bureau", reports.select(CREDIT_ID).distinct())
    reports = select_columns(
        reports.selectExpr("*", f"bigint(NULL) AS {FILE_POSITION}"),
        stored_credits.columns,
    )
    latest_reports = get_latest_reports(
        reports, stored_credits.filter("file_id IS NOT NULL")
    )
    changes = store.upsert("bureau", latest_reports, [CREDIT_ID])
    replaced_ids = semi_join(
        stored_credits.select(CREDIT_ID).distinct(), changes, CREDIT_ID
    )
    n_changed, n_replaced = run_concurrently(
        store.spark, changes.count, replaced_ids.count
    )
    store.note(credits_added=n_changed - n_replaced, credits_replaced=n_replaced)


def add_payments(store: Store, deliveries: DataFrame) -> DataFrame:
    """Adds new payment files to the stored aggregates, and returns the affected applicant IDs."""
    payments = load_new_files(store, deliveries, PAYMENT_FEED).select(
        *PAYMENT_FEED.fields
    )
    stored_features = store.read(
        PAYMENT_FEATURES, payments.select(APPLICANT_ID).distinct()
    )
    updated_features = ROLLUPS["installments"].extend(stored_features, payments)
    return store.upsert(PAYMENT_FEATURES, updated_features.rows, [APPLICANT_ID]).select(
        APPLICANT_ID
    )


def apply_credit_corrections(
    store: Store, bureau: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Applies new credit files to the stored bureau features; returns the affected applicant IDs.

    A report replaces rows, so aggregates cannot simply be incremented. Instead, features are
    recomputed only for the previous and current applicants of the reported credits.
    """
    exported_credits = bureau.drop(FILE_POSITION)
    if CREDIT_LINKS not in store:
        _index_credits(store, exported_credits)
    new_reports = load_new_files(store, deliveries, CREDIT_FEED)
    new_reports = select_columns(
        new_reports, [*exported_credits.columns, *RECORD_ORDER]
    )
    existing_reports = (
        store.read(CREDIT_CORRECTIONS)
        if CREDIT_CORRECTIONS in store
        else new_reports.limit(0)
    )
    latest_reports = store.upsert(
        CREDIT_CORRECTIONS,
        get_latest_reports(new_reports, existing_reports),
        [CREDIT_ID],
    )
    replaced_links = anti_join(
        store.read(CREDIT_LINKS, latest_reports.select(CREDIT_ID)),
        existing_reports,
        CREDIT_ID,
    )
    superseded_reports = semi_join(existing_reports, latest_reports, CREDIT_ID)
    link_deltas = union_all(
        [
            _build_credit_links(latest_reports, 1),
            _build_credit_links(replaced_links, -1),
            _build_credit_links(superseded_reports, -1),
        ]
    )
    link_deltas = materialize(link_deltas, "changed-credits")

    def load_affected_applicants_and_credits() -> tuple[DataFrame, DataFrame]:
        applicant_ids = materialize(
            link_deltas.select(APPLICANT_ID).dropna().distinct(), "holders"
        )
        corrections = store.read(CREDIT_CORRECTIONS).drop(*RECORD_ORDER)
        unchanged_credits = anti_join(
            store.read(CREDITS_BY_APPLICANT, applicant_ids), corrections, CREDIT_ID
        )
        credits = unchanged_credits.unionByName(
            semi_join(corrections, applicant_ids, APPLICANT_ID)
        )
        return applicant_ids, materialize(credits, "credits")

    (affected_applicants, applicant_credits), categories = run_concurrently(
        store.spark,
        load_affected_applicants_and_credits,
        lambda: _update_category_counts(store, link_deltas),
    )
    balance_features = store.read_features(
        get_feature_table_name("bureau_balance"), applicant_credits.select(CREDIT_ID)
    )
    recomputed = roll_up_bureau(applicant_credits, lambda: balance_features, categories)
    # Applicants with no remaining credits get a row of nulls, which is treated as no history.
    changes = recomputed.with_rows(
        affected_applicants.join(recomputed.rows, APPLICANT_ID, "left")
    )
    _merge_features(store, CREDIT_FEATURES, changes, affected_applicants)
    return affected_applicants


def _build_credit_links(credits: DataFrame, n_rows: int) -> DataFrame:
    """Selects each credit row's IDs and categories, with ``n_rows`` as the category count delta."""
    category_exprs = (f"string({column}) AS {column}" for column in _CATEGORY_COLUMNS)
    return credits.selectExpr(
        CREDIT_ID, APPLICANT_ID, *category_exprs, f"{n_rows} AS n_rows"
    )


def _index_credits(store: Store, exported_credits: DataFrame) -> None:
    links = _build_credit_links(exported_credits, 1)
    credits_with_applicant = exported_credits.dropna(subset=APPLICANT_ID)
    run_concurrently(
        store.spark,
        lambda: store.write(
            CREDITS_BY_APPLICANT,
            credits_with_applicant.hint("rebalance", APPLICANT_ID),
            APPLICANT_ID,
        ),
        lambda: store.write(
            CREDIT_LINKS, links.drop("n_rows").hint("rebalance", CREDIT_ID), CREDIT_ID
        ),
        lambda: _update_category_counts(store, links),
    )


def _update_category_counts(store: Store, link_deltas: DataFrame) -> Categories:
    """Applies the deltas to the stored counts, and returns the categories with a positive count."""
    partial_counts = unpivot_categoricals(link_deltas, _CATEGORY_COLUMNS, ["n_rows"])
    if CATEGORY_COUNTS in store:
        partial_counts = partial_counts.unionByName(store.read(CATEGORY_COUNTS))
    counts = aggregate(
        partial_counts, ["column_name", "value"], "sum(n_rows) AS n_rows"
    )
    return collect_categories(
        store.write(CATEGORY_COUNTS, counts.filter("n_rows > 0")), _CATEGORY_COLUMNS
    )


def update_matrix(store: Store, applicants: DataFrame) -> None:
    """Updates the given applicants' matrix rows with the current credit and payment features.

    Adding or removing a category changes every row. The whole matrix is then joined to the stored
    features in one pass, because splitting out these applicants would shuffle it twice.
    """
    credit_columns = [
        f.column for f in store.features("matrix") if f.source == CREDIT_FEED.name
    ]
    schema_unchanged = credit_columns == [
        f.column for f in store.features(CREDIT_FEATURES)
    ]
    keys = applicants if schema_unchanged else None
    table_names = "matrix", CREDIT_FEATURES, PAYMENT_FEATURES
    feature_tables = map_concurrently(
        store.spark, table_names, lambda name: store.read_features(name, keys)
    )
    matrix, credit_features, payment_features = feature_tables.values()
    rollups = {CREDIT_FEED.name: credit_features, PAYMENT_FEED.name: payment_features}
    base_matrix = FeatureTable(
        matrix.rows, [f for f in matrix.features if f.source not in rollups]
    )
    joined = attach_histories(base_matrix.keyed_by(APPLICANT_ID), rollups)
    source_order = [OWN_SOURCE, *APPLICANT_HISTORY_TABLES]
    features = sorted(
        joined.features, key=lambda feature: source_order.index(feature.source)
    )
    updated_matrix = FeatureTable(joined.rows, features).keyed_by(APPLICANT_ID)

    def write_matrix() -> None:
        if schema_unchanged:
            store.upsert("matrix", updated_matrix.rows, [APPLICANT_ID])
        else:
            store.write_features("matrix", updated_matrix, bucket_by=APPLICANT_ID)

    run_concurrently(
        store.spark, write_matrix, lambda: store_feature_list(store, features)
    )
    shapes = store.report["shapes"]
    store.note(
        shapes={**shapes, "matrix": {**shapes["matrix"], "columns": 1 + len(features)}},
        features_added=[f.name for f in features if f not in matrix.features],
        features_removed=[f.name for f in matrix.features if f not in features],
    )


def _merge_features(
    store: Store, name: str, changes: FeatureTable, applicants: DataFrame
) -> None:
    """Upserts the applicants' rows, rewriting the table only if a category was added or removed."""
    stored_table = store.read_features(name)
    if stored_table.columns == changes.columns:
        store.upsert(name, changes.wide(APPLICANT_ID), [APPLICANT_ID])
    else:
        unaffected_rows = anti_join(
            _align_feature_columns(stored_table, changes.features),
            applicants,
            APPLICANT_ID,
        )
        merged_table = changes.with_rows(
            unaffected_rows.unionByName(changes.wide(APPLICANT_ID))
        )
        store.write_features(name, merged_table, bucket_by=APPLICANT_ID)


def _align_feature_columns(
    stored_table: FeatureTable, features: Sequence[Feature]
) -> DataFrame:
    """Aligns stored rows to ``features``; new category shares are 0 for applicants with credits."""
    rollup = ROLLUPS["bureau"]
    existing_columns = set(stored_table.columns)
    default_share = f"IF({rollup.prefix}{rollup.count_name} IS NULL, NULL, double(0))"
    feature_exprs = (
        f"{quoted(f.column) if f.column in existing_columns else default_share} AS {quoted(f.column)}"
        for f in features
    )
    return stored_table.rows.selectExpr(APPLICANT_ID, *feature_exprs)
