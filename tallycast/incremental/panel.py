"""Yearly panel, updated incrementally from the incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tallycast.incremental.log import ORIGIN_LOG, IncidentLog
from tallycast.incremental.tables import KeyedTable
from tallycast.operators.panel import count_aggregates, with_measures


class StoredPanel(KeyedTable):
    """Panel measures per entity and year, along with the additive counts they are derived from.

    ``logged_count`` is the portion of ``incident_count`` that came from the log's seed data.
    """

    def __init__(self, spark: SparkSession, path: str, log: IncidentLog):
        self.entity = log.layout.entity
        self._log = log
        super().__init__(spark, path, [self.entity, "year"], year="year")

    def catch_up(self) -> None:
        """Aggregate the log's new incidents and upsert the affected rows, without rereading earlier incidents."""
        if self.last_batch >= self._log.last_batch:
            return
        logged_count = count_if(col("origin") == ORIGIN_LOG).alias("logged_count")
        new_incidents_df = self._log.read(after=self.last_batch)
        counts_df = new_incidents_df.groupBy(*self.keys).agg(
            *count_aggregates(), logged_count
        )
        if self.last_batch >= 0:
            sum_exprs = [
                F.sum(name).alias(name)
                for name in counts_df.columns
                if name not in self.keys
            ]
            counts_df = (
                counts_df.unionByName(
                    self.lookup(new_incidents_df).select(*counts_df.columns)
                )
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
        self.upsert(with_measures(counts_df), self._log.last_batch)


def with_change_since_seed(panel_df: DataFrame) -> DataFrame:
    """Add ``previous_count`` (the count in the seed data) and ``change`` (inserted, updated or unchanged since then)."""
    logged_count = col("logged_count")
    change_type = (
        when(logged_count == 0, "inserted")
        .when(col("incident_count") > logged_count, "updated")
        .otherwise("unchanged")
    )
    return panel_df.withColumns(
        {"previous_count": when(logged_count > 0, logged_count), "change": change_type}
    )
