"""Rollups that aggregate a history table to one feature row per key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.missing import nan_to_null_sql
from loanloom.functions.naming import require_unique_names
from loanloom.functions.sql_text import quoted
from loanloom.operators.aggregates import group_mean, aggregate_by_key
from loanloom.operators.columns import (
    select_columns,
    get_measure_fields,
    prefix_columns,
    require_columns,
    get_categorical_columns,
)
from loanloom.operators.encoding import (
    default_indicator_prefixes,
    equals_value_sql,
    build_indicator_features,
)
from loanloom.operators.features import Feature, FeatureTable
from loanloom.operators.frames import aggregate, create_local_dataframe
from loanloom.operators.skew import estimate_join, lookup_join
from loanloom.operators.vocabulary import (
    Categories,
    fit_categories,
    unpivot_categoricals,
)
from loanloom.session import run_concurrently

# Up to this many categories are counted with count_if alongside the measures, at one comparison per
# row and category. Larger sets use a group-by, whose per-row cost doesn't depend on cardinality.
MAX_COMPARED_VALUES = 32

# Maps each (column, value) pair to its indicator feature.
Indicators = Mapping[tuple[str, str], Feature]


@dataclass(frozen=True)
class Rollup:
    """Specification for aggregating a history table into means, category shares and a count.

    Attributes:
        key: the column to group by. Rows with a null key are dropped.
        counted: the column whose non-missing values are counted.
        count_name: the name of the count feature.
        prefix: the prefix added to every feature name.
        skip: columns to exclude from the features, such as IDs.
        stems: the categorical columns to compute shares for, mapped to their feature name prefixes.
            ``None`` uses every string column, with ``<column>_`` as its prefix.
    """

    key: str
    counted: str
    count_name: str
    prefix: str = ""
    skip: Sequence[str] = ()
    stems: Mapping[str, str] | None = None

    def learn(self, table: DataFrame) -> Categories:
        """Fit the categories on the whole table, including rows with a null key."""
        require_columns(table, self._stems(table))
        return fit_categories(table, list(self._stems(table)))

    def apply(
        self,
        table: DataFrame,
        categories: Categories | None = None,
        keep_totals: bool = False,
    ) -> FeatureTable:
        """Aggregate to one row per key. ``keep_totals`` retains sums and counts for ``extend``."""
        totals = self._totals(
            table, self.learn(table) if categories is None else categories
        )
        return self._means(totals.rows, totals.features, keep_totals)

    def extend(self, stored_df: DataFrame, new_df: DataFrame) -> FeatureTable:
        """Incrementally merge new history into the stored totals, returning only affected keys."""
        if self._stems(new_df):
            raise ValueError(
                "a rollup with categories can change its columns; apply it again"
            )
        new_totals = self._totals(new_df, {})
        delta_df = new_totals.rows
        affected_df = stored_df.join(
            select_columns(delta_df, [self.key]), self.key, "left_semi"
        )
        sum_exprs = (f"sum({c}) AS {c}" for c in map(quoted, delta_df.columns[1:]))
        totals_df = aggregate_by_key(
            delta_df.unionByName(select_columns(affected_df, delta_df.columns)),
            self.key,
            *sum_exprs,
        )
        return self._means(totals_df, new_totals.features, keep_totals=True)

    def _stems(self, table: DataFrame) -> Mapping[str, str]:
        if self.stems is None:
            return default_indicator_prefixes(
                get_categorical_columns(table, skip=[self.key, *self.skip])
            )
        return self.stems

    def _totals(self, table: DataFrame, categories: Categories) -> FeatureTable:
        """Return per-key sums and counts with the corresponding measure and indicator features."""
        require_columns(table, [self.key, self.counted])
        prefixes = self._stems(table)
        indicators = build_indicator_features(prefixes, categories)
        counted_expr = nan_to_null_sql(table.schema[self.counted])
        measures = []
        agg_exprs = ["count(*) AS _n_rows", f"count({counted_expr}) AS _n_counted"]
        for field in get_measure_fields(
            table, skip=[self.key, self.counted, *self.skip, *prefixes]
        ):
            measures.append(Feature.of_column(field.name))
            agg_exprs.append(
                f"sum(double({nan_to_null_sql(field)})) AS {_sum_column(measures[-1])}"
            )
            agg_exprs.append(
                f"count({nan_to_null_sql(field)}) AS {_count_column(measures[-1])}"
            )
        if len(indicators) <= MAX_COMPARED_VALUES:
            for category, feature in indicators.items():
                agg_exprs.append(
                    f"count_if({equals_value_sql(*category)}) AS {_sum_column(feature)}"
                )
            totals_df = aggregate_by_key(table, self.key, *agg_exprs)
        else:
            totals_df = _with_value_counts(
                aggregate_by_key(table, self.key, *agg_exprs), table, indicators
            )
        return FeatureTable(totals_df, [*measures, *indicators.values()])

    def _means(
        self, totals_df: DataFrame, input_features: Sequence[Feature], keep_totals: bool
    ) -> FeatureTable:
        outputs = [
            (
                (
                    replace(feature, kind="share"),
                    f"try_divide({_sum_column(feature)}, _n_rows)",
                )
                if feature.kind == "indicator"
                else (
                    feature,
                    f"try_divide({_sum_column(feature)}, {_count_column(feature)})",
                )
            )
            for feature in input_features
        ]
        outputs.append(
            (Feature.of_column(self.count_name, "count"), "double(_n_counted)")
        )
        features = [feature.prefixed(self.prefix) for feature, _ in outputs]
        require_unique_names(
            [self.key, *(feature.column for feature in features)], "the rollup"
        )
        features_df = totals_df.selectExpr(
            quoted(self.key),
            *(f"{sql} AS {quoted(f.column)}" for f, (_, sql) in zip(features, outputs)),
            *(map(quoted, totals_df.columns[1:]) if keep_totals else ()),
        )
        return FeatureTable(features_df, features)


def _with_value_counts(
    totals_df: DataFrame, table: DataFrame, indicators: Indicators
) -> DataFrame:
    """Count rows by key, column and value, pivot once per key and join onto ``totals_df``."""
    key = totals_df.columns[0]
    columns = list(dict.fromkeys(column for column, _ in indicators))
    positions_df = create_local_dataframe(
        table.sparkSession,
        [(*category, position) for position, category in enumerate(indicators)],
        "column_name string, value string, _place int",
    )
    # The lookup has one row per indicator column in the output, which bounds the broadcast size.
    long_df = unpivot_categoricals(table, columns, [key]).join(
        F.broadcast(positions_df), ["column_name", "value"]
    )
    # Repartition first: a key's counts span tasks, so a map-side collect_list only adds a sort.
    counts_df = aggregate(long_df, [key, "_place"], "count(*) AS n").repartition(
        quoted(key)
    )
    sparse_df = aggregate_by_key(
        counts_df, key, "sort_array(collect_list(struct(_place, n))) AS found"
    )
    zero_padding_expr = (
        "array_repeat(0L, entry._place - coalesce(get(found, i - 1)._place, -1) - 1)"
    )
    dense_expr = f"flatten(transform(found, (entry, i) -> array_append({zero_padding_expr}, entry.n)))"
    pivot_exprs = (
        f"coalesce(get(_counts, {position}), 0) AS {_sum_column(feature)}"
        for position, feature in enumerate(indicators.values())
    )
    joined_df = totals_df.join(
        sparse_df.selectExpr(quoted(key), f"{dense_expr} AS _counts"), key, "left"
    )
    return joined_df.selectExpr(*map(quoted, totals_df.columns), *pivot_exprs)


def _sum_column(feature: Feature) -> str:
    return quoted(f"_sum_{feature.column}")


def _count_column(feature: Feature) -> str:
    return quoted(f"_count_{feature.column}")


def compute_mean_of_means(
    links_df: DataFrame,
    build_child_features: Callable[[], FeatureTable],
    child_key: str,
    key: str,
    prefix: str = "",
) -> FeatureTable:
    """Compute a second-level rollup: each child feature's mean over a key's ``links_df`` rows.

    Children are weighted equally regardless of history length. Those without history are ignored,
    and a key gets nulls if none of its children have any. Only the two ID columns of ``links_df``
    are shuffled; hot key detection runs concurrently with building the child features.
    """
    links_df = select_columns(links_df, [key, child_key])
    child_features, join_estimate = run_concurrently(
        links_df.sparkSession,
        build_child_features,
        lambda: estimate_join([links_df], child_key),
    )
    joined_df = lookup_join(
        links_df, child_features.wide(child_key), child_key, join_estimate
    )
    means_df = prefix_columns(
        group_mean(joined_df, key, skip=[child_key]), prefix, [key]
    )
    return FeatureTable(
        means_df, [feature.prefixed(prefix) for feature in child_features.features]
    )
