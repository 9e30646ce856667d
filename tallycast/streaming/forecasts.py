"""Streaming jobs that check or update forecasts as reports arrive. Both are seeded from an existing raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.incremental.alerts import OverrunAlerts
from tallycast.incremental.live_forecast import LiveForecast
from tallycast.incremental.log import ORIGIN_LOG
from tallycast.learning.forecasting import Scorer
from tallycast.operators.forecasts import current_forecasts
from tallycast.operators.panel import Panel, aggregate_incidents
from tallycast.settings import LOCATION
from tallycast.streaming.incidents import PanelStream
from tallycast.workspace import materialize


class OverrunStream(PanelStream):
    """Maintains ``alerts`` for locations whose incident count exceeds the issued forecast as new reports arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        issued_forecasts: DataFrame,
    ):
        super().__init__(spark, folder)
        self.log.seed(history)
        thresholds_df = current_forecasts(issued_forecasts).select(
            LOCATION, col("prediction_year").alias("year"), "predicted_count"
        )
        self.alerts = OverrunAlerts(
            spark, f"{folder}/alerts", self.panel, materialize(thresholds_df)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.alerts.catch_up()

    def result(self) -> DataFrame:
        return self.alerts.read()


class ForecastStream(PanelStream):
    """Maintains in ``forecast`` a fixed ``model``'s prediction for each location, based on all reports so far."""

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, model: Scorer
    ):
        super().__init__(spark, folder)
        self.log.seed(history)
        self.forecast = LiveForecast(spark, f"{folder}/forecast", self.panel, model)

    @staticmethod
    def starting_panel(spark: SparkSession, folder: str, history: DataFrame) -> Panel:
        """Seed ``folder`` with ``history`` before streaming and return its panel, so training need not clean it again."""
        log = PanelStream(spark, folder).log
        log.seed(history)
        return Panel.of(
            aggregate_incidents(log.read().filter(col("origin") == ORIGIN_LOG))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.forecast.catch_up()

    def result(self) -> DataFrame:
        return self.forecast.read()
