"""Jobs on the published forecasts in ``issued_forecasts``, using the latest revision of each forecast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tallycast.concurrency import map_concurrently
from tallycast.operators import forecasts
from tallycast.plans.inputs import load_yearly_counts
from tallycast.settings import LOCATION
from tallycast.sources import exports
from tallycast.sources.tables import read_table
from tallycast.workspace import (
    materialize,
    resolve_output_folder,
    materialize_as_parquet,
)

logger = logging.getLogger(__name__)

PREDICTION_YEAR = "prediction_year"

# For demos only. Production exports must use their own secret salt.
EXAMPLE_SALT = "example-salt:"


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each year's forecast, without location names."""
    counts_df = materialize(_load_current_forecasts(spark, data_dir).drop(LOCATION))
    return forecasts.summarize_forecasts(counts_df, PREDICTION_YEAR)


def forecast_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations per forecast year and volume tier."""
    return forecasts.count_tiers(
        _load_current_forecasts(spark, data_dir), PREDICTION_YEAR
    )


def issued_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts with actual counts, including locations with no forecast or no incidents."""
    return forecasts.reconcile(
        _load_current_forecasts(spark, data_dir), load_yearly_counts(spark, data_dir)
    )


def forecast_tier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of predicted and actual tiers for each year."""
    return forecasts.tier_confusion(issued_forecast_accuracy(spark, data_dir))


def forecast_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the original and current forecasts per year, to show whether revisions help."""
    issued_df = read_table(spark, data_dir, "issued_forecasts")
    return forecasts.revision_outcomes(issued_df, load_yearly_counts(spark, data_dir))


def forecast_ranking_gain(
    spark: SparkSession, data_dir: str, *, bands: int = 10
) -> DataFrame:
    """Return the cumulative gain: the share of each year's incidents covered up to each band of the ranked forecast."""
    return forecasts.ranking_gain(issued_forecast_accuracy(spark, data_dir), bands)


def export_ranked_forecasts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each year's forecast as CSV, sorted by predicted count descending, and return the exported rows."""
    folder = resolve_output_folder(spark, "export_ranked_forecasts", output_dir)
    exports.write_ranked_csv(
        forecasts.rank_forecasts(
            _load_current_forecasts(spark, data_dir), PREDICTION_YEAR
        ),
        folder,
        PREDICTION_YEAR,
    )
    return exports.read_ranked_csv(spark, folder)


def publish_forecast_file(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ranked forecast for ``year`` as a single CSV file at exactly ``path``, and return its records.

    If ``year`` is omitted, one file is written for every year that has a forecast. If ``path`` is omitted,
    each file is written to ``predictions_<year>.csv`` in ``output_dir``.
    """
    if path and year is None:
        raise ValueError("A path names the file of one year, so give that year too")
    current_df = _load_current_forecasts(spark, data_dir)
    current_df = materialize_as_parquet(
        current_df if year is None else current_df.filter(col(PREDICTION_YEAR) == year),
        "forecasts",
        partition_by=[PREDICTION_YEAR],
    )
    years = (
        current_df.agg(collect_set(PREDICTION_YEAR)).first()[0]
        if year is None
        else [year]
    )
    if path:
        paths_by_year = {year: path}
    else:
        folder = resolve_output_folder(spark, "publish_forecast_file", output_dir)
        paths_by_year = {
            forecast_year: f"{folder}/predictions_{forecast_year}.csv"
            for forecast_year in years
        }

    def write_year_file(forecast_year: int) -> None:
        exports.write_forecast_file(
            current_df.filter(col(PREDICTION_YEAR) == forecast_year),
            forecast_year,
            paths_by_year[forecast_year],
        )

    map_concurrently(spark, write_year_file, years)
    return exports.read_forecast_files(spark, list(paths_by_year.values()))


def export_pseudonymised_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    salt: str = EXAMPLE_SALT,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the forecasts for external use, replacing each location name with a deterministic salted hash."""
    if salt == EXAMPLE_SALT:
        logger.warning(
            "The example salt is no secret, so readers of this export can test guesses at the names"
        )
    pseudonymised_df = forecasts.pseudonymise(
        _load_current_forecasts(spark, data_dir), salt, PREDICTION_YEAR
    )
    return exports.write_pseudonymised_csv(
        pseudonymised_df,
        resolve_output_folder(spark, "export_pseudonymised_forecast", output_dir),
    )


def _load_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    issued_df = read_table(spark, data_dir, "issued_forecasts")
    return forecasts.current_forecasts(issued_df).select(
        LOCATION, PREDICTION_YEAR, "predicted_count"
    )
