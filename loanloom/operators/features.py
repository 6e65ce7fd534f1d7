"""Feature tables and conversion from wide to long format."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import quoted, string_array_literal
from loanloom.operators.columns import select_columns

FeatureKind = Literal["measure", "code", "indicator", "share", "count"]


@dataclass(frozen=True)
class Feature:
    """Metadata for one numeric column of a wide feature table.

    ``name`` preserves the exact category value, including case and special characters. ``column``
    is the Spark- and Parquet-safe column name. ``source`` is the table it was derived from.
    """

    name: str
    column: str
    kind: FeatureKind
    source: str = ""

    @classmethod
    def of_column(cls, column: str, kind: FeatureKind = "measure") -> "Feature":
        return cls(column, column, kind)

    def prefixed(self, prefix: str) -> "Feature":
        return replace(self, name=prefix + self.name, column=prefix + self.column)


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame and its feature metadata. Non-feature columns are keys or intermediate state."""

    rows: DataFrame
    features: Sequence[Feature]

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self.features]

    def with_rows(self, df: DataFrame) -> "FeatureTable":
        return FeatureTable(df, self.features)

    def from_source(self, source: str) -> "FeatureTable":
        return FeatureTable(
            self.rows, [replace(f, source=source) for f in self.features]
        )

    def wide(self, *id_columns: str) -> DataFrame:
        """Select the ID columns followed by the features in their listed order."""
        return select_columns(self.rows, [*id_columns, *self.columns])

    def keyed_by(self, *id_columns: str) -> "FeatureTable":
        """Return a feature table with only the ID and feature columns."""
        return self.with_rows(self.wide(*id_columns))

    def packed(self, *id_columns: str, value_type: str = "double") -> DataFrame:
        """Select the ID columns and pack the features, in order, into a ``values`` array."""
        values_sql = ", ".join(
            f"CAST({quoted(column)} AS {value_type})" for column in self.columns
        )
        array_expr = f"CAST(array({values_sql}) AS array<{value_type}>) AS values"
        return self.rows.selectExpr(*map(quoted, id_columns), array_expr)

    def cells(self, *id_columns: str) -> DataFrame:
        """Unpivot to the ID columns, the ``position`` in the feature list and ``value``."""
        return _explode_values(self.packed(*id_columns), self.features)

    def long(
        self, *id_columns: str, name: str = "feature", value_type: str = "double"
    ) -> DataFrame:
        """Unpivot to the ID columns, the exact feature name and ``value``, keeping nulls.

        Unlike the wide format, the schema doesn't depend on the categories in the data.
        """
        return unpivot_features(
            self.packed(*id_columns, value_type=value_type), self.features, name
        )


def unpivot_features(
    packed_df: DataFrame, features: Sequence[Feature], name: str = "feature"
) -> DataFrame:
    """Convert packed rows to long format, several times faster than ``unpivot`` or ``stack``."""
    exploded_df = _explode_values(packed_df, features)
    names_expr = string_array_literal(feature.name for feature in features)
    return exploded_df.selectExpr(
        *map(quoted, exploded_df.columns[:-2]),
        f"{names_expr}[position] AS {quoted(name)}",
        "value",
    )


def _explode_values(packed_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    # With a non-outer explode, Spark would build each array a second time to check if it is empty.
    df = packed_df if features else packed_df.filter("false")
    return df.selectExpr("*", "posexplode_outer(values) AS (position, value)").drop(
        "values"
    )
