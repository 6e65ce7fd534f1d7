"""Data quality jobs that check cross-table consistency and explain nulls in the feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql_text import record, text
from loanloom.jobs import job
from loanloom.operators.frames import (
    aggregate,
    compute_summary_rows,
    union_all,
    union_with_source,
)
from loanloom.operators.integrity import (
    audit_compatibility,
    audit_referential_integrity,
    total,
)
from loanloom.operators.sampling import head_fraction
from loanloom.operators.skew import count_rows_per_key
from loanloom.plans.history import count_months_per_credit
from loanloom.plans.loading import PROTOTYPE_FRACTION
from loanloom.plans.summaries import OUTCOME_COUNTS
from loanloom.session import map_concurrently
from loanloom.sources.tables import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    CREDIT_ID,
    HISTORY_TABLES,
    LABEL,
    LOAN_ID,
    LOAN_HISTORY_TABLES,
    LOAN_TABLES,
    SCORING_APPLICANTS,
    FILE_POSITION,
    TRAINING_APPLICANTS,
    read_tables,
)

_APPLICANT_TABLES = (TRAINING_APPLICANTS, SCORING_APPLICANTS)


@job
def key_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each foreign key for nulls, orphans, childless parents and maximum rows per key.

    Joins and rollups silently drop null keys and orphans; this quantifies the loss. Returns one
    row per child table and key column.
    """
    tables = read_tables(spark, input_dir, [*LOAN_TABLES, SCORING_APPLICANTS])
    applicants_df = union_all(
        tables[name].select(APPLICANT_ID) for name in _APPLICANT_TABLES
    )
    relationships = (
        (applicants_df, APPLICANT_HISTORY_TABLES, APPLICANT_ID),
        (tables["bureau"], ["bureau_balance"], CREDIT_ID),
        (tables["previous_application"], LOAN_HISTORY_TABLES, LOAN_ID),
    )
    return union_all(
        audit_referential_integrity(
            parent_df, {name: tables[name] for name in child_names}, key
        )
        for parent_df, child_names, key in relationships
    )


@job
def history_route_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find applicant ID mismatches between history rows and their parent loans.

    Features group history rows by their own applicant ID, while the wide table joins through the
    loan. Returns one row per history table and affected applicant, counting the rows matched by
    both join paths, only directly, or only through the loan.
    """
    tables = read_tables(
        spark, input_dir, ["previous_application", *LOAN_HISTORY_TABLES]
    )
    history_df = union_with_source(
        {
            name: tables[name].selectExpr(LOAN_ID, f"{APPLICANT_ID} AS direct")
            for name in LOAN_HISTORY_TABLES
        }
    )
    loan_owners_df = tables["previous_application"].selectExpr(
        LOAN_ID, f"{APPLICANT_ID} AS owner"
    )
    join_paths_expr = f"""array(
        struct(direct AS {APPLICANT_ID}, IF(direct <=> owner, 'both', 'direct_only') AS route),
        struct(nullif(owner, direct) AS {APPLICANT_ID}, 'loan_only' AS route))"""
    # Pre-aggregate to one row per table, loan and applicant so long histories do not skew the join.
    join_paths_df = (
        aggregate(history_df, ["table_name", LOAN_ID, "direct"], "count(*) AS n")
        .join(loan_owners_df, LOAN_ID, "left")
        .selectExpr("table_name", "n", f"inline({join_paths_expr})")
        .filter(f"{APPLICANT_ID} IS NOT NULL")
    )
    count_exprs = (
        f"sum(IF(route = '{route}', n, 0)) AS n_{route}"
        for route in ("both", "direct_only", "loan_only")
    )
    return aggregate(join_paths_df, ["table_name", APPLICANT_ID], *count_exprs).filter(
        "n_direct_only > 0 OR n_loan_only > 0"
    )


@job
def history_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group applicants by the history tables they appear in and compute each group's default rate.

    If an applicant has no rows in a table, all features from that table are null, which explains
    most missing values in the feature matrix. Returns one row per combination of ``has_`` flags.
    """
    tables = read_tables(spark, input_dir)
    history_dfs = {name: tables[name] for name in HISTORY_TABLES}
    history_dfs["bureau_balance"] = count_months_per_credit(tables).filter(
        "n_months > 0"
    )
    flags = {f"has_{name}": f"coalesce({name} > 0, false)" for name in HISTORY_TABLES}
    flagged_df = (
        tables[TRAINING_APPLICANTS]
        .select(APPLICANT_ID, LABEL)
        .join(count_rows_per_key(history_dfs, APPLICANT_ID), APPLICANT_ID, "left")
        .selectExpr(LABEL, *(f"{sql} AS {flag}" for flag, sql in flags.items()))
    )
    return aggregate(flagged_df, list(flags), *OUTCOME_COUNTS)


@job
def sample_coverage(
    spark: SparkSession, input_dir: str, fraction: float = PROTOTYPE_FRACTION
) -> DataFrame:
    """Measure how much history sampled parents retain when tables are sampled independently.

    ``n_wanted`` counts history rows whose parent was sampled. Returns one row per history table,
    where ``coverage`` is the fraction of those rows present in the table's own sample.
    """
    tables = read_tables(spark, input_dir)
    samples = map_concurrently(
        spark, tables, lambda name: head_fraction(tables[name], FILE_POSITION, fraction)
    )

    def compute_coverage(
        parent_name: str, child_names: tuple[str, ...], key: str
    ) -> DataFrame:
        sides = {"parent": samples[parent_name]}
        for name in child_names:
            sides |= {f"all_{name}": tables[name], f"kept_{name}": samples[name]}
        has_sampled_parent = f"{key} IS NOT NULL AND parent > 0"
        count_exprs = [
            record(
                table_name=text(name),
                n_kept=total(f"kept_{name}"),
                n_wanted=total(f"all_{name}", has_sampled_parent),
                n_kept_wanted=total(f"kept_{name}", has_sampled_parent),
            )
            for name in child_names
        ]
        schema = (
            "table_name string, n_kept bigint, n_wanted bigint, n_kept_wanted bigint"
        )
        return compute_summary_rows(count_rows_per_key(sides, key), count_exprs, schema)

    return (
        compute_coverage(TRAINING_APPLICANTS, APPLICANT_HISTORY_TABLES, APPLICANT_ID)
        .unionByName(compute_coverage("bureau", ("bureau_balance",), CREDIT_ID))
        .selectExpr("*", "try_divide(n_kept_wanted, n_wanted) AS coverage")
    )


@job
def new_applicant_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate scoring applicants against the training set's ranges, types and categories.

    Returns one row per column. ``n_unseen`` counts values outside the training range or
    categories, and ``n_overflow`` those that would overflow the column's downcast integer type.
    """
    training_df, scoring_df = read_tables(spark, input_dir, _APPLICANT_TABLES).values()
    return audit_compatibility(
        training_df, scoring_df, skip=[APPLICANT_ID, FILE_POSITION]
    )
