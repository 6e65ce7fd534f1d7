"""Exceptions raised for invalid job input or configuration."""


class LoanloomError(Exception):
    """Base class for all library-specific exceptions."""


class MissingInputError(LoanloomError):
    """A required table, file or column is missing."""


class MalformedCsvError(LoanloomError):
    """A CSV export cannot be parsed into records."""


class DuplicateColumnError(LoanloomError):
    """A result would contain duplicate column names."""


class TooManyCategoriesError(LoanloomError):
    """Categorical columns have too many distinct values to one-hot encode."""


class StoreError(LoanloomError):
    """An output or work directory cannot be used."""
