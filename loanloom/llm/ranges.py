"""Range partitioning by splitter keys, using only built-in Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splitters are embedded in the query plan, so their number is capped. Range size is unbounded
# because Spark spills to disk when sorting.
MAX_RANGES = 65_536


def array_literal(values: Sequence[int | str], element_type: str) -> Column:
    """Build an array literal of numbers or hex strings with a single JVM call."""
    array_sql = f"split('{','.join(map(str, values))}', ',')" if values else "array()"
    return F.expr(f"CAST({array_sql} AS array<{element_type}>)")


def find_range_index(
    key: Column, splitters: Sequence[int | str], element_type: str
) -> Column:
    """Count splitters <= ``key`` using binary search. ``splitters`` must be in ascending order."""
    sorted_keys = array_literal(splitters, element_type)
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance_search(state: Column, step: Column) -> Column:
        can_advance = F.get(sorted_keys, state["passed"] + step - 1) <= state["key"]
        return state.withField(
            "passed", state["passed"] + F.when(can_advance, step).otherwise(0)
        )

    initial_state = F.struct(key.alias("key"), F.lit(0).alias("passed"))
    return F.aggregate(
        array_literal(steps, "int"),
        initial_state,
        advance_search,
        lambda state: state["passed"],
    )
