"""Helpers for referencing columns, adding them without name collisions, and avoiding repeated evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return expr("`" + name.replace("`", "``") + "`")


def with_columns_keeping_existing(
    df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but prefix conflicting columns with ``extra_`` instead of overwriting them."""
    used_names = {*df.columns, *new_columns}
    existing_columns = []
    for name in df.columns:
        output_name = name
        while name in new_columns and output_name in used_names:
            output_name = f"extra_{output_name}"
        used_names.add(output_name)
        existing_columns.append(column_named(name).alias(output_name))
    return df.select(
        *existing_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown. Use at most once per ``select`` or ``withColumn``.

    When Spark pushes down a filter on a derived column, it duplicates the column's expression.
    It does not push such a filter through a generator, so this explodes a single-element array.
    """
    return explode(array(value))
