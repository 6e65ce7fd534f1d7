"""Column naming for category values."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

from loanloom.errors import DuplicateColumnError

_MAX_LABEL_LENGTH = 40
_PLAIN_VALUE_PATTERN = re.compile(r"[A-Z0-9][a-z0-9 ]*")


def value_label(value: str) -> str:
    """Sanitizes a category value to letters, digits and underscores for use in a column name.

    Spark column names are case-insensitive, so only one casing can keep its plain form: ``Sold on``
    becomes ``Sold_on``. Every other value is suffixed with a hash of its exact text. A label depends
    only on its own value, so new categories never rename existing columns.
    """
    if len(value) <= _MAX_LABEL_LENGTH and _PLAIN_VALUE_PATTERN.fullmatch(value):
        return value.replace(" ", "_")
    slug = "_".join(re.findall(r"[A-Za-z0-9]+", value))[:_MAX_LABEL_LENGTH]
    return f"{slug}_{hashlib.sha256(value.encode()).hexdigest()[:10]}"


def require_unique_names(names: Sequence[str], context: str) -> None:
    """Raises ``DuplicateColumnError`` if any column names collide, ignoring case."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise DuplicateColumnError(
            f"{context} would repeat the column names {', '.join(duplicates)}"
        )
