"""Exceptions and validation for failing fast on bad input, before any expensive work starts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class NotEnoughHistoryError(ValueError):
    """Raised when the data has too few years or labelled rows to fit a model."""


class ModelNotFoundError(FileNotFoundError):
    """Raised when a directory does not contain a complete saved model."""


class TableNotInitializedError(FileNotFoundError):
    """Raised when a table has never been written to, so it has no schema yet."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks a required column, using ``description`` to name the table."""
    actual_columns = df.columns
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"The {description} lacks {', '.join(missing_columns)}; its columns are: {', '.join(actual_columns)}"
        )
