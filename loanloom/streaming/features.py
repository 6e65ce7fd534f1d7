"""Streaming feature jobs for payments, monthly credit statuses and new applicants."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import job
from loanloom.operators.aggregates import aggregate_by_key
from loanloom.operators.features import FeatureTable
from loanloom.operators.frames import aggregate
from loanloom.operators.skew import lookup_join
from loanloom.operators.vocabulary import cross_join_values
from loanloom.plans.history import ROLLUPS, get_feature_table_name
from loanloom.plans.recipe import open_recipe
from loanloom.session import map_concurrently, run_concurrently
from loanloom.sources.store import Store
from loanloom.sources.tables import (
    APPLICANT_ID,
    CREDIT_ID,
    SCORING_APPLICANTS,
    read_table,
    get_table_fingerprints,
)
from loanloom.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_stream_to_store,
)
from loanloom.workspace import materialize

# Upsert keys cannot be null, so the has_status flag distinguishes months with a null status.
_STATUS_KEY = (CREDIT_ID, "has_status", "status")


@job
def stream_installment_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Incrementally update each applicant's payment features.

    The streaming state holds a few sums per applicant. Each micro-batch upserts only changed rows.
    """
    table_name = get_feature_table_name("installments")
    payments = read_table_stream(
        spark, input_dir, "installments", files_per_batch, schema
    )
    features = ROLLUPS["installments"].apply(payments)

    def upsert_features(store: Store, batch_df: DataFrame) -> None:
        store.upsert(table_name, batch_df, [APPLICANT_ID])

    store = run_stream_to_store(
        table_name, features.rows, "update", upsert_features, output_dir, poll_seconds
    )
    return store.read(table_name)


@job
def stream_bureau_status_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Incrementally update each applicant's mean of per-credit status shares.

    The streaming state counts months per credit and status. Each micro-batch recomputes only the
    applicants whose credits changed, reading only their buckets of the count and credit link tables.
    Shares are stored as a map, so a new status does not require updating other rows.
    """
    credit_links = (
        read_table(spark, input_dir, "bureau").select(APPLICANT_ID, CREDIT_ID).dropna()
    )
    fingerprints = get_table_fingerprints(spark, input_dir, ["bureau"])
    monthly_statuses = read_table_stream(
        spark, input_dir, "bureau_balance", files_per_batch, schema
    )
    monthly_statuses = monthly_statuses.selectExpr(
        CREDIT_ID, "status IS NOT NULL AS has_status", "coalesce(status, '') AS status"
    )
    status_counts = aggregate(
        monthly_statuses.dropna(), _STATUS_KEY, "count(*) AS n_months"
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        def write_bucketed_links(key: str) -> None:
            store.write(
                f"links_by_{key}", credit_links.hint("rebalance", key), bucket_by=key
            )

        if store.report.get("inputs") != fingerprints:
            map_concurrently(spark, credit_links.columns, write_bucketed_links)
            store.note(inputs=fingerprints)
        batch_df = batch_df.hint("rebalance", CREDIT_ID)
        updated_counts = store.upsert(
            "status_counts", batch_df, _STATUS_KEY, bucket_by=CREDIT_ID
        )

        def upsert_applicant_features() -> None:
            # Materializing gives Spark size statistics, so small tables are broadcast to the scans.
            applicant_ids = store.read(
                f"links_by_{CREDIT_ID}", updated_counts.select(CREDIT_ID)
            ).select(APPLICANT_ID)
            applicant_ids = materialize(applicant_ids.distinct(), "holders")
            affected_links = materialize(
                store.read(f"links_by_{APPLICANT_ID}", applicant_ids), "links"
            )
            affected_counts = store.read(
                "status_counts", affected_links.select(CREDIT_ID).distinct()
            )
            store.upsert(
                "status_features",
                _mean_status_shares(affected_links, affected_counts),
                [APPLICANT_ID],
            )

        statuses = updated_counts.filter("has_status").select("status").distinct()
        run_concurrently(
            spark,
            upsert_applicant_features,
            lambda: store.upsert("statuses", statuses, ["status"]),
        )

    store = run_stream_to_store(
        "status_features",
        status_counts,
        "update",
        process_batch,
        output_dir,
        poll_seconds,
    )
    features = store.read("status_features")
    shares = features.selectExpr(APPLICANT_ID, "explode(shares) AS (status, share)")
    return (
        cross_join_values(features.drop("shares"), store.read("statuses"))
        .join(shares, [APPLICANT_ID, "status"], "left")
        .selectExpr(
            APPLICANT_ID, "status", "n_credits", "coalesce(share, 0) AS mean_share"
        )
    )


def _mean_status_shares(credit_links: DataFrame, status_counts: DataFrame) -> DataFrame:
    """Return each applicant's ``n_credits`` with monthly history and mean ``shares`` by status."""
    per_credit = aggregate_by_key(
        status_counts,
        CREDIT_ID,
        "sum(n_months) AS all_months",
        "collect_list(struct(IF(has_status, status, NULL) AS status, n_months)) AS statuses",
    )
    # Exploding yields one row per credit and status, so count each credit only at position 0.
    credit_shares = (
        lookup_join(credit_links, per_credit, CREDIT_ID)
        .selectExpr(
            APPLICANT_ID, "all_months", "posexplode(statuses) AS (place, entry)"
        )
        .selectExpr(
            APPLICANT_ID,
            "entry.status",
            "entry.n_months / all_months AS share",
            "place",
        )
    )
    per_status = aggregate(
        credit_shares,
        [APPLICANT_ID, "status"],
        "sum(share) AS total",
        "count_if(place = 0) AS n",
    )
    totals_expr = (
        "collect_list(struct(status, total)) FILTER (WHERE status IS NOT NULL)"
    )
    per_applicant = aggregate_by_key(
        per_status,
        APPLICANT_ID,
        "sum(n) AS n_credits",
        f"map_from_entries({totals_expr}) AS totals",
    )
    shares_expr = "transform_values(totals, (_, total) -> total / n_credits)"
    return per_applicant.selectExpr(
        APPLICANT_ID, "n_credits", f"{shares_expr} AS shares"
    )


@job
def stream_applicant_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Append a model-ready feature row for each new applicant, using a training run's recipe.

    ``training_dir`` is that run's output directory; by default the recipe is saved once in a
    subdirectory of the output. Returns one row per applicant and feature.
    """
    output_store = Store(spark, output_dir)
    recipe = open_recipe(
        output_store, input_dir, training_dir, resume="scoring_matrix" in output_store
    )
    applicants = read_table_stream(
        spark, input_dir, SCORING_APPLICANTS, files_per_batch, schema
    )

    def append_features(store: Store, batch_df: DataFrame) -> None:
        # Micro-batches have no size statistics. Materialize first so Spark can broadcast small ones.
        store.append(
            "scoring_matrix", recipe.apply(materialize(batch_df, "arrivals")).rows
        )

    store = run_stream_to_store(
        "applicants",
        applicants,
        "append",
        append_features,
        output_store.root,
        poll_seconds,
    )
    return FeatureTable(store.read("scoring_matrix"), recipe.features).long(
        APPLICANT_ID
    )
