"""Next-year forecast, updated incrementally from the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallycast.incremental.panel import StoredPanel
from tallycast.incremental.tables import BATCH_COLUMN, KeyedTable
from tallycast.learning.forecasting import Scorer
from tallycast.operators.features import future_panel
from tallycast.operators.panel import MEASURE_COLUMNS, Panel


class LiveForecast(KeyedTable):
    """One forecast per entity, always equivalent to scoring the full current panel with the same model."""

    def __init__(
        self, spark: SparkSession, path: str, panel: StoredPanel, model: Scorer
    ):
        super().__init__(spark, path, [panel.entity])
        self._panel, self._model = panel, model

    def catch_up(self) -> None:
        """Re-score the entities with new incidents and upsert the forecasts that changed.

        The first incident of a year adds a row to every entity's time series, which triggers a full re-score.
        """
        panel = self._panel
        if self.last_batch >= panel.last_batch:
            return
        first_batch_by_year = dict(
            panel.versions().groupBy("year").agg(F.min(BATCH_COLUMN)).collect()
        )
        has_new_year = self.last_batch < 0 or any(
            batch_id > self.last_batch for batch_id in first_batch_by_year.values()
        )
        changed_keys_df = panel.versions(after=self.last_batch).select(*self.keys)

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            return table.read() if has_new_year else table.lookup(changed_keys_df)

        observed_df = read_affected_rows(panel).select(*panel.keys, *MEASURE_COLUMNS)
        future_df = future_panel(
            Panel(observed_df, tuple(sorted(first_batch_by_year)), panel.entity)
        )
        forecasts_df = self._model.transform(future_df).select(
            *panel.keys,
            col("incident_count_lag1").alias("last_count"),
            col("hist_total_incidents").alias("total_count"),
            "predicted_count",
        )
        if self.last_batch >= 0:
            forecasts_df = forecasts_df.join(
                read_affected_rows(self), forecasts_df.columns, "left_anti"
            )
        self.upsert(forecasts_df, panel.last_batch)
