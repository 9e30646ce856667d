"""Persistent log of cleaned, deduplicated incidents."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from tallycast.functions.columns import column_named, with_columns_keeping_existing
from tallycast.functions.dates import date_pruning_filter
from tallycast.functions.hashing import FINGERPRINT, fingerprint
from tallycast.incremental.fingerprints import FingerprintIndex
from tallycast.incremental.tables import BATCH_COLUMN, BatchTable
from tallycast.operators import cleaning
from tallycast.operators.panel import AGGREGATION_INPUT_COLUMNS
from tallycast.operators.profiling import date_span
from tallycast.settings import INCIDENT_LOG, LogLayout
from tallycast.workspace import materialize

logger = logging.getLogger(__name__)

ORIGIN_LOG = "log"
ORIGIN_FEED = "feed"

# Maximum number of incoming reports whose fingerprints (16 bytes each) are broadcast.
MAX_BROADCAST_REPORTS = 2_000_000


class MergeCounts(NamedTuple):
    """Row counts from a merge. Duplicates within the incoming batch count as ``already_present``."""

    rejected: int
    already_present: int
    inserted: int


class IncidentLog:
    """Cleaned, deduplicated incidents with their ``origin``, partitioned by year and sorted by date.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of a streaming
    deduplication. Instead, each incident is stored with its fingerprint, and merges compare only those.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: LogLayout = INCIDENT_LOG,
        broadcast_reports: int = MAX_BROADCAST_REPORTS,
    ):
        self.layout = layout
        self._table = BatchTable(spark, path, partition_by=["year"])
        self._index = FingerprintIndex(
            spark, f"{path}/_fingerprints", self._table, layout.date
        )
        self._broadcast_reports = broadcast_reports

    @property
    def last_batch(self) -> int:
        return self._table.last_batch

    def read(self, after: int = -1) -> DataFrame:
        """Read all incidents, or only those written after batch ``after``."""
        return self._table.read(after).drop(BATCH_COLUMN, FINGERPRINT)

    def seed(self, reports_df: DataFrame) -> None:
        """Initialize the table from an existing raw log. No-op if the table is already initialized."""
        if self.last_batch < 0:
            self._append(self._as_stored(reports_df, ORIGIN_LOG))

    def merge(self, reports_df: DataFrame) -> MergeCounts:
        """Clean raw reports and insert the incidents not already in the table, however late they arrive."""
        incoming_df = self._as_stored(reports_df, ORIGIN_FEED)
        self._table.require_same_columns(incoming_df)
        rejected_count, yearly_stats = self._yearly_spans(reports_df)
        valid_count = sum(row.reports for row in yearly_stats)

        previous_batch = self.last_batch
        self._index.catch_up()
        if previous_batch >= 0 and yearly_stats:
            existing_df = self._fingerprints_within(yearly_stats)
            if valid_count <= self._broadcast_reports:
                # Each incoming fingerprint matches at most one stored one, so both joins can broadcast without a shuffle.
                incoming_df = materialize(incoming_df)
                existing_df = broadcast(
                    existing_df.join(
                        broadcast(incoming_df.select(FINGERPRINT)),
                        FINGERPRINT,
                        "left_semi",
                    )
                )
            incoming_df = incoming_df.join(existing_df, FINGERPRINT, "left_anti")
        self._append(incoming_df)

        inserted_count = self.read(after=previous_batch).count()
        counts = MergeCounts(
            rejected_count, valid_count - inserted_count, inserted_count
        )
        logger.info(
            "Log batch %d: %d rejected, %d already present, %d inserted",
            self.last_batch,
            *counts,
        )
        return counts

    def _incidents(self, reports_df: DataFrame) -> DataFrame:
        """Clean and deduplicate raw reports, and add a fingerprint to each incident."""
        valid_df = cleaning.get_valid_reports(reports_df, self.layout)
        incidents_df = valid_df.distinct().withColumn(
            FINGERPRINT, fingerprint(valid_df.schema)
        )
        return cleaning.with_calendar_and_flags(incidents_df, self.layout)

    def _as_stored(self, reports_df: DataFrame, origin: str) -> DataFrame:
        return with_columns_keeping_existing(
            self._incidents(reports_df), {"origin": lit(origin)}
        )

    def _yearly_spans(self, reports_df: DataFrame) -> tuple[int, list[Row]]:
        """Return the number of rejected reports, and the count and date range of valid reports per year."""
        year = when(
            cleaning.has_required_keys(self.layout),
            F.year(column_named(self.layout.date)),
        ).alias("year")
        by_year = cleaning.standardize_reports(reports_df, self.layout).groupBy(year)
        yearly_stats = by_year.agg(
            count("*").alias("reports"), *date_span(self.layout)
        ).collect()
        rejected_count = sum(row.reports for row in yearly_stats if row.year is None)
        return rejected_count, [row for row in yearly_stats if row.year is not None]

    def _fingerprints_within(self, yearly_stats: list[Row]) -> DataFrame:
        """Read the stored fingerprints, pruned to the years and date range of the incoming batch."""
        start_date = min(row.first_date for row in yearly_stats)
        end_date = max(row.last_date for row in yearly_stats)
        existing_df = self._index.read().filter(
            col("year").isin([row.year for row in yearly_stats])
        )
        return existing_df.filter(
            date_pruning_filter(column_named(self.layout.date), start_date, end_date)
        ).select(FINGERPRINT)

    def _append(self, incidents_df: DataFrame) -> None:
        self._table.append(
            incidents_df.sortWithinPartitions("year", column_named(self.layout.date)),
            self.last_batch + 1,
        )


class CompactIncidentLog(IncidentLog):
    """An ``IncidentLog`` for count-only jobs that stores each incident's entity, date and flags, but no free text."""

    def _incidents(self, reports_df: DataFrame) -> DataFrame:
        output_columns = [
            *self.layout.required_columns,
            *AGGREGATION_INPUT_COLUMNS,
            FINGERPRINT,
        ]
        # Record the source schema in the column comment so the table rejects reports with a different schema,
        # whose fingerprints would never match.
        source_fields = sorted(
            field.simpleString()
            for field in cleaning.normalize_columns(reports_df, self.layout).schema
        )
        facts_df = cleaning.select_incident_facts(
            reports_df, output_columns, self.layout
        )
        return facts_df.withMetadata(
            FINGERPRINT, {"comment": f"of ({' '.join(source_fields)})"}
        )
