"""Shared storage for job outputs and for the checkpoints that truncate lineage."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.columns import column_named

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.tallycast.output.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallycast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder for files that can be deleted after the application ends."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return the job's output folder: ``output_dir`` if given, otherwise a new one in ``spark.tallycast.output.dir``.

    If neither is set, fall back to a scratch folder and log a warning.
    """
    if output_dir:
        folder = str(output_dir)
    elif output_root := spark.conf.get(OUTPUT_DIR_KEY, None):
        folder = f"{output_root}/{job_name}-{uuid.uuid4().hex}"
    else:
        folder = new_scratch_folder(spark, job_name)
        logger.warning(
            "The outputs of %s expire with the checkpoints; set %s to keep them",
            job_name,
            OUTPUT_DIR_KEY,
        )
    logger.info("%s writes to %s", job_name, folder)
    return folder


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize_as_parquet(
    table: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers benefit from column pruning and predicate pushdown."""
    spark = table.sparkSession
    folder = new_scratch_folder(spark, name)
    table.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return (
        spark.read.schema(table.schema)
        .parquet(folder)
        .select(*map(column_named, table.columns))
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
