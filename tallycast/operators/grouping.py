"""Per-group aggregations and joins that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    max_by,
    octet_length,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tallycast.workspace import materialize

BROADCAST_THRESHOLD_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 64
_MAX_HOT_KEYS = 10_000
_NUM_SALT_BUCKETS = 1024


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``broadcast_bytes``.

    Without the hint, Spark learns the size only after it has started shuffling the other side of the join.
    """
    return (
        broadcast(df)
        if df.agg(_estimate_size_bytes()).first()[0] <= broadcast_bytes
        else df
    )


def join_null_safe(df: DataFrame, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a ``groupBy(*keys)`` result to ``df``. Null keys match, and empty ``keys`` means one global group."""
    if not keys:
        global_aggregates = agg_df.select(struct("*")).scalar()
        return (
            df.withColumn("_figures", global_aggregates)
            .select("*", "_figures.*")
            .drop("_figures")
        )
    key_aliases = {key: f"_figures_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, avoiding a window that would move the group into one task.

    Uses a broadcast join if the aggregated result is small enough. Otherwise uses a shuffle join,
    salting hot keys to spread their rows across tasks.
    """
    agg_df = materialize(df.groupBy(*keys).agg(*aggregates, count("*").alias("_rows")))
    size_bytes, total_rows = agg_df.agg(_estimate_size_bytes(), F.sum("_rows")).first()
    if not keys or size_bytes <= broadcast_bytes:
        return join_null_safe(df, broadcast(agg_df.drop("_rows")), keys)

    # Fewer than _MAX_HOT_KEYS keys can exceed this threshold, and only their hashes are broadcast.
    is_hot = col("_rows") > total_rows / _MAX_HOT_KEYS
    hot_keys_df = broadcast(
        agg_df.filter(is_hot).select(xxhash64(*keys).alias("_hot")).distinct()
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        joined_df = input_df.join(hot_keys_df, xxhash64(*keys) == col("_hot"), "left")
        return joined_df.withColumn(
            "_salts", when(col("_hot").isNull(), 1).otherwise(_NUM_SALT_BUCKETS)
        ).drop("_hot")

    salted_df = (
        with_salt_count(df)
        .withColumn("_salt", pmod(spark_partition_id(), "_salts"))
        .drop("_salts")
    )
    replicated_df = with_salt_count(agg_df).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return join_null_safe(
        salted_df, replicated_df.drop("_salts", "_rows"), [*keys, "_salt"]
    ).drop("_salt")


def bucket_counts(column: str, num_buckets: int) -> Column:
    """Return an array aggregate of row counts for each value of ``column`` from 0 to ``num_buckets - 1``."""
    return expr(
        f"array({', '.join(f'count_if({column} = {index})' for index in range(num_buckets))})"
    )


def count_per_bucket(
    df: DataFrame, keys: Sequence[str], bucket: Column, num_buckets: int, name: str
) -> DataFrame:
    """Count rows per group and zero-based ``bucket`` index. Empty buckets have a count of 0."""
    counts_df = (
        df.withColumn("cell", bucket)
        .groupBy(*keys)
        .agg(bucket_counts("cell", num_buckets).alias("_counts"))
    )
    return counts_df.select(*keys, posexplode("_counts").alias("cell", name))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Each task shuffles at most one row per key."""
    latest_row = max_by(struct("*"), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_latest")).select("_latest.*")


def _estimate_size_bytes() -> Column:
    """Return an aggregate that overestimates a DataFrame's in-memory size in bytes."""
    return zeroifnull(F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES))
