"""Exceptions for data errors that fail a job. Out-of-range settings raise ``ValueError`` instead."""

from collections.abc import Sequence


class CohortKitError(Exception):
    """Base class for errors with a user-facing message."""


class MissingTableError(CohortKitError):
    """Raised when an input table is not found at the given path."""


class MissingColumnError(CohortKitError):
    """Raised when a stored table is missing schema columns, which Spark would otherwise read as null."""

    def __init__(self, table: str, columns: Sequence[str], path: str):
        super().__init__(
            f"table '{table}' has no column {', '.join(map(repr, columns))} in {path}"
        )


class InvalidRowsError(CohortKitError):
    """Raised when rows fail validation in a table that requires every row to be valid."""

    def __init__(self, validation_results: Sequence):
        super().__init__(
            "; ".join(str(result) for result in validation_results if result.n_invalid)
        )
        self.verdicts = validation_results


class UnmatchedKeyError(CohortKitError):
    """Raised when a strict lookup finds no match for a row's join key."""


class UnseenCategoryError(CohortKitError):
    """Raised when strict encoding encounters a category that was not in the training data."""


class TooManyRowsError(CohortKitError):
    """Raised when a table that must be small, such as model parameters, exceeds its row limit."""
