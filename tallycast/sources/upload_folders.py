"""Read a folder of CSV files, each with its own header, into the input format of ``tallycast.operators.uploads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8

from tallycast.schemas import create_small_df
from tallycast.sources import files

MAX_UPLOAD_BYTES = 256 << 20

_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|bz2|deflate|lz4|snappy|zip|zst|zstd)$"


def read_uploads(
    spark: SparkSession, folder: str, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Read ``folder`` recursively into one row per file, with ``file_id`` (its path), ``file_name`` and ``csv_text``.

    Each file is loaded whole into a task's memory, so a file that exceeds ``max_bytes`` or is compressed (its real
    size is unknown) raises ``ValueError`` before anything is read. Spark ignores files and subfolders whose names
    start with ``_`` or a dot; these get a row with null text so that they are reported as skipped.
    """
    folder = str(folder)
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    if (
        unsupported_file := files_df.filter(
            (col("length") > max_bytes) | col("path").rlike(_COMPRESSED_FILE_PATTERN)
        )
        .select("path")
        .first()
    ):
        raise ValueError(
            f"{unsupported_file.path} is compressed or above {max_bytes} bytes; split it, or use read_csv_log"
        )

    uploads_df = files_df.select(
        "path", make_valid_utf8(col("content").cast("string")).alias("csv_text")
    )
    # Spark lists zero-byte files but returns no rows for them.
    empty_files_df = (
        files.list_input_files(files_df)
        .join(files_df.select("path"), "path", "anti")
        .withColumn("csv_text", lit(""))
    )
    hidden_files_df = create_small_df(
        spark,
        ((path, None) for path in files.list_hidden_paths(spark, folder)),
        "path string, csv_text string",
    )
    all_files_df = uploads_df.union(empty_files_df).union(hidden_files_df)
    return all_files_df.selectExpr(
        "path AS file_id", "substring_index(path, '/', -1) AS file_name", "csv_text"
    )
