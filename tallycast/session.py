"""Helpers for creating Spark sessions tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job's query plans generate several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_OBJECT_HASH_AGGREGATE_KEY = "spark.sql.execution.useObjectHashAggregateExec"
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile larger methods, and Spark's codegen exceeds this limit on the wide feature panel.
_MAX_JIT_METHOD_BYTES = 8000


def build_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Start a local session with ``local_cores`` threads, or use the ``spark-submit`` master if it is None."""
    builder = SparkSession.builder.appName("tallycast").config(map=SESSION_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", local_memory)
            # With a single session in a single process, per-session class loaders only slow down plan compilation.
            .config("spark.sql.artifact.isolation.enabled", False)
        )
    return builder.getOrCreate()


def get_session_with_min_partitions(spark: SparkSession, tasks: int) -> SparkSession:
    """Return a copy of ``spark`` with at least ``tasks`` scan and shuffle partitions, or ``spark`` itself if ``tasks <= 1``.

    Spark reads both settings at execution time, which may be long after a job has returned its DataFrame.
    They are therefore set on a new session, which shares the SparkContext and cache but not temporary views,
    leaving the caller's configuration unchanged. The new session also avoids generated methods that are too large
    to JIT-compile. Generating smaller methods instead adds overhead that only pays off on large tables.
    """
    if tasks <= 1:
        return spark
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    for key in (_MIN_SCAN_PARTITIONS_KEY, _SHUFFLE_PARTITIONS_KEY):
        new_session.conf.set(
            key,
            max(
                tasks, int(spark.conf.get(key) or spark.sparkContext.defaultParallelism)
            ),
        )
    new_session.conf.set(
        _HUGE_METHOD_LIMIT_KEY,
        min(_MAX_JIT_METHOD_BYTES, int(spark.conf.get(_HUGE_METHOD_LIMIT_KEY))),
    )
    return new_session


def with_sort_based_aggregation(df: DataFrame) -> DataFrame:
    """Return ``df`` bound to a new session that uses sort-based aggregation for functions such as ``collect_set``.

    By default Spark uses object hash aggregation and falls back to sorting after 128 groups, keeping a second copy
    of each key. When the grouping key is the whole row, this doubles a task's memory usage.
    """
    # tasks > 1 always creates a new session, and a union uses the session of its left-hand DataFrame.
    sort_agg_session = get_session_with_min_partitions(df.sparkSession, tasks=2)
    sort_agg_session.conf.set(_OBJECT_HASH_AGGREGATE_KEY, False)
    return sort_agg_session.createDataFrame([], df.schema).limit(0).union(df)
