"""Jobs that read a table as a stream, process all available data, and return the stored result.

Rerunning a job with the same ``output_dir`` processes only new files. To run a job continuously
instead, call ``start(stream, every=...)`` on its class in ``tallycast.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.concurrency import alongside
from tallycast.learning.forecasting import (
    FeatureTable,
    DeferredScorer,
    Scorer,
    require_training_years,
)
from tallycast.learning.model import CountModel
from tallycast.plans.inputs import load_reports
from tallycast.plans.training import train_and_save
from tallycast.plans.uploads import OUTPUT_COLUMNS
from tallycast.settings import DEFAULT_BOOSTING_SETTINGS, BoostingSettings
from tallycast.sources.tables import read_table, stream_table
from tallycast.streaming.forecasts import ForecastStream, OverrunStream
from tallycast.streaming.incidents import PanelStream, ReportStream, UploadStream
from tallycast.streaming.monitors import ErrorMonitor, FeedMonitor
from tallycast.workspace import resolve_output_folder


def stream_clean_incidents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and store the incident feed, regardless of how late duplicates arrive."""
    job = ReportStream(
        spark, resolve_output_folder(spark, "stream_clean_incidents", output_dir)
    )
    return job.run(stream_table(spark, data_dir, "incident_feed"))


def stream_incident_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV uploads into a clean incident log as they arrive. Re-uploading a file adds no rows."""
    job = UploadStream(
        spark, resolve_output_folder(spark, "stream_incident_files", output_dir)
    )
    return job.run(stream_table(spark, data_dir, "incident_files")).select(
        *OUTPUT_COLUMNS
    )


def stream_location_year_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain yearly and quarterly counts per location from raw reports, updating past years for late-arriving data."""
    job = PanelStream(
        spark, resolve_output_folder(spark, "stream_location_year_counts", output_dir)
    )
    return job.run(stream_table(spark, data_dir, "incidents"))


def stream_cleaning_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Monitor the feed for redeliveries, rejected records and prior-year reports, grouped by received date."""
    job = FeedMonitor(
        spark, resolve_output_folder(spark, "stream_cleaning_audit", output_dir)
    )
    return job.run(stream_table(spark, data_dir, "incident_feed"))


def stream_error_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain running error metrics per model and test year as holdout scores arrive."""
    job = ErrorMonitor(
        spark, resolve_output_folder(spark, "stream_error_metrics", output_dir)
    )
    return job.run(stream_table(spark, data_dir, "holdout_scores"))


def stream_forecast_overruns(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per location and year when new feed incidents take its count above the published forecast."""
    folder = resolve_output_folder(spark, "stream_forecast_overruns", output_dir)
    job = OverrunStream(
        spark,
        folder,
        load_reports(spark, data_dir),
        read_table(spark, data_dir, "issued_forecasts"),
    )
    return job.run(stream_table(spark, data_dir, "incident_feed")).drop(
        "raised_in_batch"
    )


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    boosting: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh next year's forecast as feed data arrives, using the model saved in ``model_dir``.

    If ``model_dir`` is omitted, the first run trains a model on the historical log only, and later runs reuse it.
    The first micro-batch is merged and aggregated concurrently with training; only scoring blocks on the model.
    """
    folder = resolve_output_folder(spark, "stream_forecast_refresh", output_dir)
    history_df = load_reports(spark, data_dir)
    model_path = f"{folder}/model" if model_dir is None else model_dir

    def refresh_forecast(model: Scorer) -> DataFrame:
        return ForecastStream(spark, folder, history_df, model).run(
            stream_table(spark, data_dir, "incident_feed")
        )

    if model_dir is not None or CountModel.is_saved(spark, model_path):
        return refresh_forecast(CountModel.load(spark, model_path))
    panel_df = ForecastStream.starting_panel(spark, folder, history_df)
    require_training_years(panel_df)

    def train_model() -> CountModel:
        train_and_save(FeatureTable.of(panel_df), model_path, boosting=boosting)
        return CountModel.load(spark, model_path)

    with alongside(spark, train_model) as pending_model:
        return refresh_forecast(DeferredScorer(pending_model))
