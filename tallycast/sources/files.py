"""File listing and single-file I/O through the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

# Success markers and checksum files that Hadoop writes alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)$")
_COPY_BUFFER_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, with the scheme of the file system that Spark would use for it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files that match the glob ``pattern``, including those under matching folders."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``path`` of each input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    decoded_uri = url_decode(replace("value", lit("+"), lit("%2B")))
    return DataFrame(uris.toDF(), spark).select(
        regexp_replace(decoded_uri, r"^(\w+):///", "$1:/").alias("path")
    )


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths under ``folder`` that Spark ignores for starting with ``_`` or ``.``, except Hadoop metadata files."""
    file_system, _ = _get_filesystem_and_path(spark, folder)

    def glob_status(pattern: str):
        return file_system.globStatus(_get_filesystem_and_path(spark, pattern)[1]) or ()

    hidden_paths = []
    while len(glob_status(f"{folder}/*")):
        hidden_paths += (
            status.getPath().toString() for status in glob_status(f"{folder}/[_.]*")
        )
        folder += "/*"
    return [path for path in hidden_paths if not _METADATA_FILE_PATTERN.search(path)]


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return ``folder/name`` for an output that may overwrite only its own previous version.

    A hidden marker file next to it records ownership. Raises ``FileExistsError`` if the path exists without a marker.
    """
    path = f"{folder}/{name}"
    marker_path = f"{folder}/.{name}.tallycast"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier output of this kind, so it will not be replaced"
            )
        write_text(spark, marker_path, "")
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating parent folders as needed."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def concatenate_files(
    spark: SparkSession, path: str, heading: str, parts: Iterable[str]
) -> None:
    """Stream ``heading`` and the files in ``parts`` into a temporary file, then rename it over ``path`` once complete."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_system, target_path = _get_filesystem_and_path(
        spark, qualify_path(spark, path)
    )
    if file_system.isDirectory(target_path):
        raise IsADirectoryError(f"{path} is a folder")
    if file_system.getScheme() == "file":
        # Use the raw local file system, since the checksummed one would also write a .crc sidecar file.
        file_system = file_system.getRawFileSystem()
    temp_path = hadoop.fs.Path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
    output_stream = file_system.create(temp_path)
    try:
        output_stream.write(heading.encode())
        for part_file_system, part_path in (
            _get_filesystem_and_path(spark, part) for part in parts
        ):
            input_stream = part_file_system.open(part_path)
            try:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )
            finally:
                input_stream.close()
    finally:
        output_stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
    hadoop.fs.FileContext.getFileContext(target_path.toUri(), hadoop_conf).rename(
        temp_path, target_path, rename_options
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
