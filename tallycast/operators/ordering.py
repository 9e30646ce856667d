"""Exact ranks and medians that never sort a whole table or group in a single task.

Both range-partition the sorted rows, storing the partition ID in ``_slice``. A cumulative sum of the
partition sizes then gives each partition's row offset within its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from tallycast.operators.grouping import broadcast_if_small, join_null_safe
from tallycast.workspace import materialize

# The sketch's rank error is at most a tenth of the distance from these percentiles to the median.
_MEDIAN_BOUND_PERCENTILES = [0.499, 0.501]
_SKETCH_ACCURACY = 10_000


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank per ``within`` group, sorted by ``order_by``, which must not produce ties."""
    indexed_df = _range_partition(df, within, order_by).withColumn(
        "_serial", monotonically_increasing_id()
    )
    indexed_df = materialize(indexed_df)
    offsets_df = broadcast_if_small(
        materialize(
            _compute_partition_sizes(
                indexed_df, count("*"), F.min("_serial").alias("_first")
            )
        )
    )
    ranked_df = indexed_df.join(offsets_df, ["_group", "_slice"]).withColumn(
        name, expr("_before + (_serial - _first) + 1")
    )
    return ranked_df.drop("_serial", *offsets_df.columns)


def exact_median(
    df: DataFrame, value: Column, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's exact median of the non-null values, averaging the middle two for an even count.

    Values are pre-aggregated into counts, so a frequent value takes only one row. The cumulative count
    is then computed only for partitions that contain a median position.
    """
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(*within, value.alias("_value"))
        .agg(count("*").alias("_copies"))
    )
    counts_df = materialize(_range_partition(counts_df, within, ["_value"]))
    offsets_df = _compute_partition_sizes(counts_df, F.sum("_copies"))
    median_partitions_df = materialize(
        offsets_df.filter(
            _contains_median_position(expr("_before + _size"), col("_size"))
        )
    )
    cumulative_window = Window.partitionBy("_group", "_slice").orderBy("_value")
    median_values_df = (
        counts_df.join(broadcast_if_small(median_partitions_df), ["_group", "_slice"])
        .withColumn(
            "_reached", col("_before") + F.sum("_copies").over(cumulative_window)
        )
        .filter(_contains_median_position(col("_reached"), col("_copies")))
    )
    return median_values_df.groupBy(*within).agg(avg("_value").alias(name))


def approx_median_bounds(value: Column) -> Column:
    """Return an aggregate of tight lower and upper bounds guaranteed to enclose a group's two middle values."""
    return percentile_approx(value, _MEDIAN_BOUND_PERCENTILES, _SKETCH_ACCURACY)


def clamp_to_bounds(value: Column, bounds: Column) -> Column:
    """Clamp ``value`` to its group's ``approx_median_bounds``.

    This preserves the median, but leaves ``exact_median`` only about one value in 500 to shuffle and sort.
    """
    return (
        when(value < bounds[0], bounds[0])
        .when(value > bounds[1], bounds[1])
        .otherwise(value)
    )


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value: Column, name: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and the ``exact_median`` of ``value`` for each group."""
    return join_null_safe(
        df.groupBy(*keys).agg(*aggregates), exact_median(df, value, name, keys), keys
    )


def _range_partition(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and add the group key and partition ID. Boundaries are non-deterministic, so callers must materialise."""
    group_key = struct(*within) if within else lit(0)
    return df.orderBy(*within, *order_by).withColumns(
        {"_group": group_key, "_slice": spark_partition_id()}
    )


def _compute_partition_sizes(
    partitioned_df: DataFrame, size_expr: Column, *extra_aggregates: Column
) -> DataFrame:
    """Compute the ``_size``, row offset (``_before``) and group ``_total`` for each group and partition."""
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes_df = partitioned_df.groupBy("_group", "_slice").agg(
        size_expr.alias("_size"), *extra_aggregates
    )
    return sizes_df.withColumns(
        {
            "_before": F.sum("_size").over(cumulative_window) - col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )


def _contains_median_position(end: Column, length: Column) -> Column:
    """Check whether the ``length`` positions ending at ``end`` include a median position of ``_total`` rows."""
    return (end >= expr("(_total + 1) DIV 2")) & (end - length <= expr("_total DIV 2"))
