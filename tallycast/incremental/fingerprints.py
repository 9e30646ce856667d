"""Fingerprint index for a stored log, with tiered compaction so that a merge reads few directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.columns import column_named
from tallycast.functions.hashing import FINGERPRINT
from tallycast.incremental.tables import BatchTable

SEGMENTS_PER_LEVEL = 8


class FingerprintIndex:
    """Index that compacts every ``fan_in`` log batches into a segment, and every ``fan_in`` segments into a larger one.

    Segment ``n`` ends at batch ``n`` and covers as many batches as the largest power of ``fan_in`` that divides ``n``.
    Both the number of directories to read and the write amplification are therefore logarithmic in the number of
    batches. Batch 0, usually by far the largest, is never rewritten. ``fan_in`` must not change for an existing log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log: BatchTable,
        date: str,
        fan_in: int = SEGMENTS_PER_LEVEL,
    ):
        self._log, self._fan_in = log, fan_in
        self._segments = BatchTable(spark, f"{path}/fan_in_{fan_in}")
        self._order = ["year", column_named(date)]

    def read(self) -> DataFrame:
        """Return the year, date and fingerprint of every stored incident. Call ``catch_up`` first."""
        return self._between(-1, self._log.last_batch)

    def catch_up(self) -> None:
        """Write the segment completed by the latest log batch, if any. Must be called before the next log append."""
        last_batch = self._log.last_batch
        if self._span(last_batch) > 1 and self._segments.last_batch < last_batch:
            segment_df = self._between(
                last_batch - self._span(last_batch), last_batch - 1
            ).union(self._rows(self._log, [last_batch]))
            self._segments.append(
                segment_df.orderBy(*self._order, FINGERPRINT), last_batch
            )

    def _between(self, after_batch: int, end_batch: int) -> DataFrame:
        batch_ids, segment_ids = [], []
        while end_batch > after_batch:
            (segment_ids if self._span(end_batch) > 1 else batch_ids).append(end_batch)
            end_batch -= self._span(end_batch)
        batches_df = self._rows(self._log, batch_ids)
        return (
            batches_df.union(self._rows(self._segments, segment_ids))
            if segment_ids
            else batches_df
        )

    def _rows(self, table: BatchTable, batch_ids: Sequence[int]) -> DataFrame:
        return table.read_batches(batch_ids).select(*self._order, FINGERPRINT)

    def _span(self, batch_id: int) -> int:
        span = 1
        while batch_id > 0 and batch_id % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span
