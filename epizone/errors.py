"""Exceptions raised by jobs."""


class MissingInputError(RuntimeError):
    """A required table, file, column or zone is missing."""


class DataQualityError(RuntimeError):
    """A mandatory data quality check failed."""


class NotConvergedError(RuntimeError):
    """Model fitting stalled before reaching the convergence tolerance."""


class UnsafeQueryError(ValueError):
    """A user-supplied query is not a read-only query on the allowed table."""
