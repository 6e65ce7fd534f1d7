"""Operators that turn a text corpus into training data for a language model.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as empty. Texts are never truncated.
- A null ``doc_id`` is preserved and sorts last.
- Duplicate rows and ids are allowed. Each operator documents how it handles duplicate rows.
- Other columns are never read, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
