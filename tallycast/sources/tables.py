"""Readers for the input tables, each stored as a ``NAME.parquet`` file or folder in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.schemas import SCHEMAS
from tallycast.sources.files import escape_glob, exists

# Large because every micro-batch is compared with stored rows, but capped so a backlog is committed incrementally.
MAX_BATCH_BYTES = 1 << 40


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether table ``name`` exists in ``data_dir``."""
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, ingesting each file once.

    Each micro-batch takes up to ``files_per_batch`` pending files or, if unset, as many as fit in ``MAX_BATCH_BYTES``.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(**rate_limit_options)
    # The file source only accepts directories and globs; using a glob also supports single-file tables.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")
