"""Helpers for the ``doc_id`` and ``text`` columns that every operator reads from a DataFrame of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from tallycast.errors import require_columns


def to_valid_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that no input column collides with an operator's internal columns."""
    require_columns(documents, ["doc_id", "text"], "table of documents")
    return documents.select(col("doc_id").cast("long"), to_valid_text().alias("text"))


def row_key() -> Column:
    """Return a 16-byte hash of the id and text, which identifies a document even if its id is null or duplicated."""
    hash_input = concat(
        coalesce(col("doc_id").cast("long").cast("string"), lit("")),
        lit(":"),
        to_valid_text(),
    )
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
