"""Readers for raw event logs stored as Parquet or as CSV with a header.

Deduplication holds all of a task's distinct reports in memory, both before and after the shuffle. Large logs are
therefore read through ``get_session_with_min_partitions``, so the task count grows with the input, not the task size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, length, lit, nullif, when

from tallycast.functions.columns import column_named
from tallycast.session import get_session_with_min_partitions
from tallycast.sources.files import get_total_bytes

# About a million reports, since logs are repetitive and compress roughly 15x.
PARQUET_BYTES_PER_TASK = 16 << 20
CSV_BYTES_PER_TASK = 64 << 20
# Smaller tasks clean each report faster and leave fewer cores idle at the end of the scan.
_SCAN_TASKS_PER_SHUFFLE_TASK = 4

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_log(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a raw log as Parquet if ``path`` ends in ``.parquet``, otherwise with ``read_csv_log``."""
    path = str(path)
    if path.rstrip("/").endswith(".parquet"):
        return _read_parquet_log(spark, path)
    return read_csv_log(spark, path, multi_line)


def read_csv_log(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file with a header, or a folder of files with identical headers, with all columns as strings.

    Lines may end in LF, CRLF or a mix of both, and fields beyond the header's width are ignored. Each file is
    read by a single task regardless of size; if no field contains a line break, disable ``multi_line`` so Spark
    can split large files across tasks. In a folder, a mismatched header or an unnamed column fails the read.
    Use ``read_uploads`` for such files, or to report records with extra fields.
    """
    path = str(path)
    spark = get_session_with_min_partitions(
        spark, _estimate_task_count(spark, path, CSV_BYTES_PER_TASK)
    )
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    has_multiple_files = len(files_df.select("path").take(2)) > 1
    reader = spark.read.options(
        recursiveFileLookup=True,
        header=True,
        escape='"',
        enforceSchema=not has_multiple_files,
    )
    # Without lineSep, Spark infers the line ending from the first line and merges records that use the other one.
    reports_df = (
        reader.csv(path, multiLine=True, lineSep="\n")
        if multi_line
        else reader.csv(path)
    )
    column_names = [
        _clean_header_name(raw_name) or f"_c{index}"
        for index, raw_name in enumerate(reports_df.columns)
    ]
    return (_strip_carriage_returns(reports_df) if multi_line else reports_df).toDF(
        *column_names
    )


def _read_parquet_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log, using smaller scan tasks for the log only and not for the much smaller derived tables.

    File splits are planned by the session that opened the files, while a union uses the session of its first input.
    """
    num_tasks = _estimate_task_count(spark, path, PARQUET_BYTES_PER_TASK)
    if num_tasks <= 1:
        return spark.read.parquet(path)
    reports_df = get_session_with_min_partitions(
        spark, _SCAN_TASKS_PER_SHUFFLE_TASK * num_tasks
    ).read.parquet(path)
    return (
        get_session_with_min_partitions(spark, num_tasks)
        .createDataFrame([], reports_df.schema)
        .limit(0)
        .union(reports_df)
    )


def _estimate_task_count(spark: SparkSession, path: str, bytes_per_task: int) -> int:
    return math.ceil(get_total_bytes(spark, path) / bytes_per_task)


def _clean_header_name(raw_name: str) -> str:
    name = raw_name.removesuffix("\r")
    return name[1:].strip('"') if name.startswith(_BYTE_ORDER_MARK) else name


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the CR left by a CRLF from each record's last field, and drop blank lines containing only a CR.

    Spark does not expose which fields were quoted, so a CR that ends the last field's actual value is stripped too.
    """
    fields = [column_named(name) for name in df.columns]
    if not fields:
        return df
    is_last_flags = [*(next_field.isNull() for next_field in fields[1:]), lit(True)]
    trimmed_fields = [
        when(
            is_last & field.endswith("\r"),
            nullif(left(field, length(field) - 1), lit("")),
        ).otherwise(field)
        for field, is_last in zip(fields, is_last_flags, strict=True)
    ]
    return df.filter(~(is_last_flags[0] & fields[0].eqNullSafe("\r"))).select(
        *trimmed_fields
    )
