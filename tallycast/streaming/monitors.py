"""Streaming metrics for the report feed and for scored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit, when

from tallycast.functions import metrics
from tallycast.functions.dates import date_pruning_filter
from tallycast.functions.numbers import is_finite
from tallycast.incremental.tables import BATCH_COLUMN, BatchTable, KeyedTable
from tallycast.operators.cleaning import standardize_reports, has_required_keys
from tallycast.settings import INCIDENT_LOG
from tallycast.streaming.job import StreamJob
from tallycast.workspace import cached

_RECEIVED_DATE_COLUMN = "received_date"


class FeedMonitor(StreamJob):
    """Maintains in ``daily`` the deliveries, distinct messages, rejected reports and report delay per received date.

    ``messages`` stores the IDs already counted. A redelivered message keeps its original received timestamp,
    so each micro-batch is deduplicated only against the IDs within its date range.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.messages = BatchTable(spark, f"{folder}/messages")
        self.daily = KeyedTable(spark, f"{folder}/daily", [_RECEIVED_DATE_COLUMN])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardize_reports(stream_df).select(
            "message_id",
            col("received_at").cast("date").alias(_RECEIVED_DATE_COLUMN),
            when(has_required_keys(), col(INCIDENT_LOG.date)).alias("report_date"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._mark_new(batch_df, batch_id)) as messages_df:
            self.messages.append(
                messages_df.filter("is_new").select(
                    "message_id", _RECEIVED_DATE_COLUMN
                ),
                batch_id,
            )
            daily_stats_df = messages_df.groupBy(_RECEIVED_DATE_COLUMN).agg(
                F.sum("deliveries").alias("deliveries"),
                expr("count_if(is_new) AS messages"),
                expr("count_if(is_new AND report_date IS NULL) AS rejected"),
                expr(
                    "count_if(is_new AND year(report_date) < year(received_date)) AS prior_year_reports"
                ),
                F.max(datediff(_RECEIVED_DATE_COLUMN, "report_date")).alias(
                    "max_delay_days"
                ),
            )
            self.daily.upsert(self._add_stored(daily_stats_df), batch_id)

    def result(self) -> DataFrame:
        return self.daily.read()

    def _mark_new(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per message, with its ``deliveries`` count in this batch and an ``is_new`` flag."""
        messages_df = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("deliveries")
        )
        if self.messages.last_batch < 0 or batch_df.isEmpty():
            return messages_df.withColumn("is_new", lit(True))
        min_date, max_date = batch_df.agg(
            F.min(_RECEIVED_DATE_COLUMN), F.max(_RECEIVED_DATE_COLUMN)
        ).first()
        seen_df = self.messages.read().filter(
            (col(BATCH_COLUMN) < batch_id)
            & date_pruning_filter(col(_RECEIVED_DATE_COLUMN), min_date, max_date)
        )
        joined_df = messages_df.join(
            seen_df.select("message_id", BATCH_COLUMN), "message_id", "left"
        )
        return joined_df.withColumn("is_new", col(BATCH_COLUMN).isNull()).drop(
            BATCH_COLUMN
        )

    def _add_stored(self, daily_stats_df: DataFrame) -> DataFrame:
        if self.daily.last_batch < 0:
            return daily_stats_df
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("deliveries", "messages", "rejected", "prior_year_reports")
        ]
        combined_df = daily_stats_df.unionByName(self.daily.lookup(daily_stats_df))
        return combined_df.groupBy(_RECEIVED_DATE_COLUMN).agg(
            *sum_exprs, F.max("max_delay_days").alias("max_delay_days")
        )


class ErrorMonitor(StreamJob):
    """Maintains in ``metrics`` the bias and error metrics per model and test year.

    The streaming state holds only a few sums per group, and each micro-batch writes only the groups it updated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.metrics = KeyedTable(
            spark, f"{folder}/metrics", ["model_name", "test_year"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        predicted = col("predicted")
        actual = when(is_finite(col("actual")) & is_finite(predicted), col("actual"))
        return stream_df.groupBy(*self.metrics.keys).agg(
            count(actual).alias("pairs"),
            count_if(actual.isNull()).alias("skipped"),
            metrics.mean_residual(actual, predicted).alias("mean_residual"),
            metrics.mae(actual, predicted).alias("mae"),
            metrics.rmse(actual, predicted).alias("rmse"),
            metrics.smape(actual, predicted).alias("smape"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.metrics.last_batch:
            # This replayed batch is already stored, but Spark only commits its state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        self.metrics.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.metrics.read()
