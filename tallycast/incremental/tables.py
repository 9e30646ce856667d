"""Parquet tables written in numbered batches, with support for resuming after a failure.

Each write goes to a new directory and is committed only once Spark has written its ``_SUCCESS`` marker.
Incomplete writes are ignored, and existing rows are never modified or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tallycast.errors import TableNotInitializedError
from tallycast.functions.columns import column_named
from tallycast.operators.grouping import broadcast_if_small, get_latest_per_key
from tallycast.sources import files
from tallycast.workspace import materialize

BATCH_COLUMN = "table_batch"
SNAPSHOT_INTERVAL = 32

_WRITE_ID_COLUMN = "write_id"
_COMMITTED_PATH_PATTERN = re.compile(
    rf"{BATCH_COLUMN}=(\d+)/{_WRITE_ID_COLUMN}=\w+(?=/_SUCCESS$)"
)
# Maximum number of batches to look up individually. Beyond this, listing the whole table is faster.
_MAX_LOOKUPS = 2 * SNAPSHOT_INTERVAL


class BatchTable:
    """An append-only table whose writes are idempotent per batch ID.

    ``last_batch`` is the ID of the latest committed batch, or -1 if there is none. Each write records its batch ID
    first, so opening the table or reading recent batches does not require listing older directories.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = str(path)
        self._partition_by = partition_by
        self._schema_file = f"{path}/_schema.json"
        self._attempt_file = f"{path}/_last_attempt"
        self._folders: dict[int, str | None] = {}
        self.last_batch = self._find_last_batch()

    def numbers(self, after: int = -1) -> list[int]:
        """Return the IDs of committed batches greater than ``after``."""
        candidate_ids = range(after + 1, self.last_batch + 1)
        if (
            sum(batch_id not in self._folders for batch_id in candidate_ids)
            > _MAX_LOOKUPS
        ):
            self._folders = dict.fromkeys(candidate_ids) | self._finished("*")
        return [batch_id for batch_id in candidate_ids if self._folder(batch_id)]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch or a later one is already committed.

        A batch ID of -1 only initializes the schema of a new table, so that it can be read.
        """
        if self.last_batch < 0:
            files.write_text(self._spark, self._schema_file, df.schema.json())
        if batch_id <= self.last_batch:
            return
        self.require_same_columns(df)
        files.write_text(self._spark, self._attempt_file, f"{batch_id}\n")
        batch_path = f"{self._path}/{BATCH_COLUMN}={batch_id}/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*self._partition_by).parquet(batch_path)
        self._folders[batch_id], self.last_batch = batch_path, batch_id

    def require_same_columns(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if the column names, types or comments of ``df`` differ from the stored schema."""
        if self.last_batch >= 0 and (
            mismatches := _column_signatures(df.schema)
            ^ _column_signatures(self._schema())
        ):
            raise ValueError(
                f"The columns differ from those stored in {self._path}: {', '.join(sorted(mismatches))}"
            )

    def read(self, after: int = -1) -> DataFrame:
        """Read the batches with IDs greater than ``after``, including the batch ID as ``table_batch``."""
        return self.read_batches(self.numbers(after))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the committed batches with the given IDs."""
        if not files.exists(self._spark, self._schema_file):
            raise TableNotInitializedError(f"No finished batch in {self._path}")
        schema = self._schema()
        columns = [*map(column_named, schema.names), BATCH_COLUMN]
        reader = self._spark.read.schema(
            schema.add(BATCH_COLUMN, "long").add(_WRITE_ID_COLUMN, "string")
        )
        return (
            reader.option("basePath", self._path)
            .parquet(*map(self._folder, batch_ids))
            .select(*columns)
        )

    def _find_last_batch(self) -> int:
        last_attempt = files.exists(
            self._spark, self._attempt_file
        ) and files.read_text(self._spark, self._attempt_file)
        # A missing trailing newline means the attempt file was only partially written.
        if last_attempt and last_attempt.endswith("\n"):
            return next(
                (
                    batch_id
                    for batch_id in range(int(last_attempt), -1, -1)
                    if self._folder(batch_id)
                ),
                -1,
            )
        return max(self._finished("*"), default=-1)

    def _folder(self, batch_id: int) -> str | None:
        if batch_id not in self._folders:
            self._folders[batch_id] = self._finished(str(batch_id)).get(batch_id)
        return self._folders[batch_id]

    def _finished(self, batch_glob: str) -> dict[int, str]:
        markers = files.find(
            self._spark,
            self._path,
            f"{BATCH_COLUMN}={batch_glob}/{_WRITE_ID_COLUMN}=*/_SUCCESS",
        )
        return {
            int(match[1]): f"{self._path}/{match[0]}"
            for match in map(_COMMITTED_PATH_PATTERN.search, markers)
        }

    def _schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(files.read_text(self._spark, self._schema_file))
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts write only the changed rows, and reads return the latest version of each key. The first
    upsert in every ``snapshot_every`` batch IDs writes a full snapshot, so a read never merges more
    than that many versions. If ``year`` names one of the key columns, the table is partitioned by it
    and lookups read only the requested partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        year: str | None = None,
    ):
        self._batches = BatchTable(spark, path, partition_by=[year] if year else [])
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._year = year

    @property
    def last_batch(self) -> int:
        """The batch ID of the latest committed upsert, or -1 if there is none."""
        return self._batches.last_batch

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df``, which must have one row per key, unless ``batch_id`` was already applied."""
        if 0 <= self.last_batch < self._snapshot_start(batch_id):
            versions_df = self.versions().unionByName(
                updates_df.withColumn(BATCH_COLUMN, lit(batch_id))
            )
            updates_df = get_latest_per_key(
                versions_df, self.keys, [BATCH_COLUMN]
            ).drop(BATCH_COLUMN)
        self._batches.append(updates_df, batch_id)

    def versions(self, after: int = -1) -> DataFrame:
        """Return all row versions from the latest snapshot onward whose ``table_batch`` is greater than ``after``."""
        return self._batches.read(self._since_snapshot(after))

    def read(self, after: int = -1) -> DataFrame:
        """Return the current rows, optionally limited to those written after batch ``after``."""
        return self._latest(self.versions(after), after)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, joining on whichever key columns it contains.

        The table is scanned but not shuffled, unless the keys are too numerous to broadcast.
        """
        join_keys = [key for key in self.keys if key in keys_df.columns]
        versions_df, keys_df = self.versions(), materialize(
            keys_df.select(*join_keys).distinct()
        )
        if self._year in join_keys:
            versions_df = versions_df.filter(
                col(self._year).isin(keys_df.agg(collect_set(self._year)).first()[0])
            )
        return self._latest(
            versions_df.join(
                broadcast_if_small(keys_df), join_keys, "left_semi"
            ).select(*versions_df.columns)
        )

    def _latest(self, versions_df: DataFrame, after: int = -1) -> DataFrame:
        has_multiple_batches = (
            len(self._batches.numbers(self._since_snapshot(after))) > 1
        )
        return (
            get_latest_per_key(versions_df, self.keys, [BATCH_COLUMN])
            if has_multiple_batches
            else versions_df
        ).drop(BATCH_COLUMN)

    def _since_snapshot(self, after: int) -> int:
        return max(after, self._snapshot_start(self.last_batch) - 1)

    def _snapshot_start(self, batch_id: int) -> int:
        return batch_id // self._snapshot_every * self._snapshot_every


def _column_signatures(schema: StructType) -> set[str]:
    return {
        f"{field.simpleString()} {field.metadata.get('comment', '')}".strip()
        for field in schema
    }
