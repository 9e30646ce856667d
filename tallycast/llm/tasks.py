"""Helpers for running NumPy code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.llm.arrays import chunk_slices
from tallycast.sources.files import qualify_path, write_bytes
from tallycast.workspace import new_scratch_folder

Batches = Iterable[pa.RecordBatch]
# One Arrow array, NumPy array or list per output column.
Columns = Sequence

_contexts_with_library: WeakSet = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns matching ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        ),
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each cogroup, which must fit in memory.

    ``func`` must return columns matching ``schema``.
    """
    ship_library(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: pa.table(
            list(func(left_table, right_table)), schema=arrow_schema
        ),
        schema,
    )


def split_batches(
    batches: Batches, column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about ``max_bytes`` of ``column`` each. Rows are never split."""
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def coalesce_tables(tables: Iterable[pa.Table], target_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of about ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= target_rows:
            yield pa.concat_tables(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(buffer)


def preaggregate_counts(
    tables: Iterable[pa.Table], keys: Sequence[str], target_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Sum ``count`` by key within chunks of about ``target_rows`` rows, as a map-side combine to reduce task output."""
    for table in coalesce_tables(tables, target_rows):
        totals = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Pass it explicitly for shuffles that Spark must not coalesce because their rows are small but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors once per application, so they do not need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files("tallycast"), "tallycast")
    path = qualify_path(spark, f"{new_scratch_folder(spark, 'tallycast')}.zip")
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
