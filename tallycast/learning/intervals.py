"""Prediction intervals for next year's forecast, calibrated on backtest residuals (split conformal prediction).

Tree models shrink predictions for the few largest locations towards the rest, even when their counts are stable. The
base interval therefore spans the forecast and the last count, which makes it wide exactly where the model has this
bias. For calibration, a model is fitted without the latest year and used to forecast it. The nonconformity scores are
the signed distances from each base bound to the actual count, divided by the expected spread at that count level.
One score quantile per bound, computed over all locations, then adjusts next year's base intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
    sqrt,
)

from tallycast.concurrency import run_concurrently
from tallycast.learning.forecasting import fit_point_in_time_model, forecast_ahead
from tallycast.learning.studies import backtest
from tallycast.operators.panel import Panel
from tallycast.settings import LEVEL_DRIFT, DEFAULT_BOOSTING_SETTINGS, BoostingSettings


def forecast_with_intervals(
    panel: Panel,
    coverage: float,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Return the point-in-time forecast with intervals expected to cover a ``coverage`` fraction of the entities."""
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage}")
    panel.require_years(
        3, "a warm-up year, one to train on and one to measure errors on"
    )
    calibration_df, forecast_df = run_concurrently(
        panel.observed.sparkSession,
        lambda: backtest(panel, 1, settings),
        lambda: forecast_ahead(panel, fit_point_in_time_model(panel, settings)),
    )
    forecast_df = forecast_df.select(
        *panel.key, "predicted_count", col("incident_count_lag1").alias("last_count")
    )
    return with_prediction_intervals(forecast_df, calibration_df, coverage).drop(
        "last_count"
    )


def with_prediction_intervals(
    forecast_df: DataFrame, calibration_df: DataFrame, coverage: float
) -> DataFrame:
    """Add ``lower_count`` and ``upper_count``, calibrated on the ``residual`` column of ``calibration_df``.

    Both DataFrames must have ``predicted_count`` and ``last_count``. The interval always contains ``predicted_count``.
    """
    predicted = col("predicted_count")
    tail_probability = (1 - coverage) / 2
    base_bounds = least(predicted, "last_count"), greatest(predicted, "last_count")
    scores = (
        (predicted + col("residual") - bound) / _residual_scale(bound)
        for bound in base_bounds
    )
    quantiles = calibration_df.agg(
        *map(percentile_approx, scores, (tail_probability, 1 - tail_probability))
    ).first()
    lower, upper = (
        rint(bound + quantile * _residual_scale(bound)).cast("long")
        for bound, quantile in zip(base_bounds, quantiles, strict=True)
    )
    return forecast_df.withColumns(
        {
            "lower_count": greatest(least(lower, predicted), lit(0)),
            "upper_count": greatest(upper, predicted),
        }
    )


def _residual_scale(count: Column) -> Column:
    """Return the expected spread of a count: Poisson noise at low counts and level drift at high ones. Never 0."""
    return sqrt(count + 1 + F.pow(LEVEL_DRIFT * count, 2))
