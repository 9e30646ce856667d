"""Streaming jobs that ingest reports or uploads into a cleaned incident log and maintain its yearly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallycast.concurrency import run_concurrently
from tallycast.incremental.log import CompactIncidentLog, IncidentLog
from tallycast.incremental.panel import StoredPanel
from tallycast.incremental.tables import BatchTable
from tallycast.operators.cleaning import get_rejected_reports
from tallycast.operators.panel import COUNT_COLUMNS, QUARTER_COUNT_COLUMNS
from tallycast.operators.uploads import (
    parse_uploads,
    get_skipped_input,
    get_accepted_reports,
)
from tallycast.schemas import DELIVERY_COLUMNS
from tallycast.settings import INCIDENT_LOG, LogLayout
from tallycast.streaming.job import StreamJob
from tallycast.workspace import cached


class ReportStream(StreamJob):
    """Appends new, deduplicated incidents to ``incidents`` and writes invalid reports to ``quarantine``."""

    log_type = IncidentLog

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: LogLayout = INCIDENT_LOG,
        delivery_columns: Sequence[str] = DELIVERY_COLUMNS,
    ):
        super().__init__(folder)
        self.log = self.log_type(spark, f"{folder}/incidents", layout)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._delivery_columns = delivery_columns

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.append(
                get_rejected_reports(batch_df, self.log.layout), batch_id
            ),
            lambda: self.log.merge(batch_df.drop(*self._delivery_columns)),
        )

    def result(self) -> DataFrame:
        return self.log.read().drop("origin")


class PanelStream(ReportStream):
    """Upserts the location-years affected by each micro-batch into ``panel``, keeping only a compact incident log."""

    log_type = CompactIncidentLog

    def __init__(
        self, spark: SparkSession, folder: str, layout: LogLayout = INCIDENT_LOG
    ):
        super().__init__(spark, folder, layout)
        self.panel = StoredPanel(spark, f"{folder}/panel", self.log)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.panel.catch_up()

    def result(self) -> DataFrame:
        return self.panel.read().select(
            *self.panel.keys, *COUNT_COLUMNS, *QUARTER_COUNT_COLUMNS
        )


class UploadStream(StreamJob):
    """Appends new incidents from incoming CSV files to ``incidents`` and records skipped input in ``skipped``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.log = IncidentLog(spark, f"{folder}/incidents")
        self.skipped = BatchTable(spark, f"{folder}/skipped")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_uploads(batch_df)) as parsed_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.skipped.append(get_skipped_input(parsed_df), batch_id),
                lambda: self.log.merge(get_accepted_reports(parsed_df)),
            )

    def result(self) -> DataFrame:
        return self.log.read().drop("origin")
