"""Missing-value handling and header name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, octet_length, regexp_replace, translate, when

# Placeholder for missing string values after cleaning.
UNKNOWN = "Unknown"

# Strings that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))


def is_missing(text: Column) -> Column:
    """Check for null or an exact missing-value marker. Never returns null; a length check rules out most values."""
    return text.isNull() | (
        (octet_length(text) <= _MAX_MARKER_LENGTH) & text.isin(*MISSING_MARKERS)
    )


def or_unknown(text: Column) -> Column:
    """Replace missing values with ``Unknown``."""
    return when(is_missing(text), UNKNOWN).otherwise(text)


def normalize_name(name: str) -> str:
    """Trim and lowercase a header name, and replace each inner space with an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalized_name(name: Column) -> Column:
    """Column-expression equivalent of ``normalize_name``, for header names stored as data."""
    return translate(lower(regexp_replace(name, r"(?U)\A\s+|\s+\z", "")), " ", "_")
