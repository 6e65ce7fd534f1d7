"""Helpers that safely render arbitrary names and values as Spark SQL identifiers and literals."""

import re
from collections.abc import Iterable

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _.,:/()#<>+-]*")


def quoted(name: str) -> str:
    """Quotes a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Returns a SQL string literal.

    Strings with special characters are hex-encoded, so neither the session's escaping rules nor
    ``${...}`` substitution can alter them. The optimizer constant-folds the cast back to a literal.
    """
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS string)"


def string_array_literal(values: Iterable[str]) -> str:
    """Returns an ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"


def number(value: int | float) -> str:
    """Returns a bigint or double literal with no loss of precision."""
    return f"CAST('{value}' AS {'bigint' if isinstance(value, int) else 'double'})"


def record(**fields: str) -> str:
    """Returns a struct expression with one named field per keyword argument."""
    return f"struct({', '.join(f'{sql} AS {quoted(name)}' for name, sql in fields.items())})"
