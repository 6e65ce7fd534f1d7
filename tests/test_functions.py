import csv
import io

import numpy as np
import pyarrow as pa
import pytest

from loanloom.errors import DuplicateColumnError
from loanloom.functions.naming import require_unique_names, value_label
from loanloom.functions.sql_text import number, string_array_literal
from tests.awkward_tables import EDGE_CASE_STRINGS

VALUES = [value for value in EDGE_CASE_STRINGS if value is not None]


def evaluate(table, sql, dtype, *values):
    return [
        row[0]
        for row in table(f"x {dtype}", *((v,) for v in values))
        .selectExpr(sql)
        .collect()
    ]


def test_string_literals_round_trip_through_sql_parser(spark):
    assert spark.range(1).selectExpr(string_array_literal(VALUES)).first()[0] == VALUES


def test_numeric_literals_preserve_precision(spark):
    values = (-(2**63), 2**63 - 1, 0.1, 5e-324, float("inf"))
    assert tuple(spark.range(1).selectExpr(*map(number, values)).first()) == values


def test_labels_are_identifier_safe_and_unique_ignoring_case():
    labels = [value_label(value) for value in VALUES]
    require_unique_names(labels, "labels")
    assert all(label.isascii() and f"x{label}".isidentifier() for label in labels)
    assert list(map(value_label, ["Closed", "Sold on", "0"])) == [
        "Closed",
        "Sold_on",
        "0",
    ]


def test_duplicate_column_check_is_case_insensitive():
    with pytest.raises(DuplicateColumnError, match="Amount, amount"):
        require_unique_names(["amount", "id", "Amount"], "the table")
