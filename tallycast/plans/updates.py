"""Batch jobs that incrementally update stored tables. Rerun a job with the same ``output_dir`` to resume it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from tallycast.incremental.log import CompactIncidentLog, IncidentLog
from tallycast.incremental.panel import StoredPanel, with_change_since_seed
from tallycast.incremental.revisions import CurrentForecasts
from tallycast.operators.panel import MEASURE_COLUMNS
from tallycast.plans.inputs import load_reports
from tallycast.schemas import DELIVERY_COLUMNS, create_small_df
from tallycast.sources.exports import write_tables
from tallycast.sources.tables import read_table
from tallycast.workspace import resolve_output_folder


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the clean log in ``incidents``, insert new incidents from the feed, and write the counts to ``last_merge``."""
    folder = resolve_output_folder(spark, "merge_feed_into_log", output_dir)
    incident_log = IncidentLog(spark, f"{folder}/incidents")
    incident_log.seed(load_reports(spark, data_dir))
    merge_counts = incident_log.merge(_load_feed(spark, data_dir))
    write_tables(
        folder,
        last_merge=create_small_df(
            spark, [merge_counts], "rejected long, already_present long, inserted long"
        ),
    )
    return incident_log.read()


def upsert_location_year_panel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the log's yearly ``panel``, then upsert only the location-years affected by new incidents in the feed."""
    folder = resolve_output_folder(spark, "upsert_location_year_panel", output_dir)
    incident_log = CompactIncidentLog(spark, f"{folder}/ledger")
    incident_log.seed(load_reports(spark, data_dir))
    panel = StoredPanel(spark, f"{folder}/panel", incident_log)
    panel.catch_up()
    incident_log.merge(_load_feed(spark, data_dir))
    panel.catch_up()
    return with_change_since_seed(panel.read()).select(
        *panel.keys, *MEASURE_COLUMNS, "previous_count", "change"
    )


def upsert_current_forecasts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest forecast for each location and year into ``current_forecasts``.

    Forecasts issued before their prediction year are applied as one batch, and later revisions as a second batch.
    """
    folder = resolve_output_folder(spark, "upsert_current_forecasts", output_dir)
    table = CurrentForecasts(spark, f"{folder}/current_forecasts")
    issued_df = read_table(spark, data_dir, "issued_forecasts")
    is_issued_in_advance = year("issued_at") < col("prediction_year")
    table.apply(issued_df.filter(is_issued_in_advance))
    table.apply(issued_df.filter(~is_issued_in_advance))
    issued_date = col("issued_at").cast("date").alias("issued_date")
    return table.read().select(
        *table.keys, "forecast_id", issued_date, "predicted_count"
    )


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_feed").drop(*DELIVERY_COLUMNS)
