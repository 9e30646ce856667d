"""Alerts for locations whose incident count exceeds their published forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tallycast.incremental.panel import StoredPanel
from tallycast.incremental.tables import KeyedTable


class OverrunAlerts(KeyedTable):
    """One row per location and year that was within its forecast when the log was seeded and now exceeds it.

    ``raised_in_batch`` is the log batch in which the forecast was first exceeded. Later reports update the
    counts but not this column, so the rows written in that same batch are the new alerts to send.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        panel: StoredPanel,
        forecasts_df: DataFrame,
    ):
        """``forecasts_df`` must have at most one ``predicted_count`` per panel key."""
        super().__init__(spark, path, panel.keys)
        self._panel, self._forecasts = panel, forecasts_df

    def catch_up(self) -> None:
        """Upsert alerts for the panel rows that changed since the last call."""
        batch_id = self._panel.last_batch
        if self.last_batch >= batch_id:
            return
        overruns_df = (
            self._panel.read(after=self.last_batch)
            .join(self._forecasts, self.keys)
            .filter(
                "logged_count <= predicted_count AND incident_count > predicted_count"
            )
            .select(*self.keys, "predicted_count", "logged_count", "incident_count")
            .withColumn("excess", expr("incident_count - predicted_count"))
        )
        raised_in_batch = lit(batch_id).cast("long")
        if self.last_batch >= 0:
            existing_alerts_df = self.lookup(
                self._panel.versions(after=self.last_batch)
            )
            overruns_df = overruns_df.join(
                existing_alerts_df.select(*self.keys, "raised_in_batch"),
                self.keys,
                "left",
            )
            raised_in_batch = coalesce("raised_in_batch", raised_in_batch)
        self.upsert(
            overruns_df.withColumn("raised_in_batch", raised_in_batch), batch_id
        )
