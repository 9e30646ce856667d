"""Naive baseline forecasts. A trained model is only worth running if it outperforms them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    element_at,
    lit,
    posexplode,
    rint,
    sequence,
    when,
)

from tallycast.operators.panel import Panel, entity_year_window
from tallycast.settings import TARGET

# Lookback window per method: each one averages up to this many previous years.
BASELINE_YEARS = {"last_year": 1, "mean_2y": 2, "mean_3y": 3}


def baseline_predictions(panel: Panel) -> DataFrame:
    """Backtest each baseline ``method`` for every entity and every year except the first."""
    window = entity_year_window(panel.entity)
    rolling_means = {
        method: rint(avg(TARGET).over(window.rowsBetween(-years, -1))).cast("long")
        for method, years in BASELINE_YEARS.items()
    }
    wide_df = panel.dense().withColumns(rolling_means)
    predictions = wide_df.unpivot(
        [panel.entity, "year", TARGET], list(rolling_means), "method", "predicted_count"
    )
    return predictions.filter(col("predicted_count").isNotNull())


def project_two_year_mean(panel: Panel, horizon: int) -> DataFrame:
    """Recursively forecast ``horizon`` years, each as the mean of the previous two actual or forecast values.

    The recursion runs over an array in each entity's row, so the query plan does not grow with the horizon.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")
    previous_year = panel.before(panel.latest_year).latest_year
    last_two_counts = [
        F.sum(when(col("year") == year, col(TARGET)).otherwise(0))
        for year in (previous_year, panel.latest_year)
    ]
    seed_df = panel.observed.groupBy(panel.entity).agg(
        array(*last_two_counts).alias("_series")
    )
    series = aggregate(
        sequence(lit(1), lit(horizon)),
        "_series",
        lambda acc, _: array_append(
            acc, rint((element_at(acc, -1) + element_at(acc, -2)) / 2).cast("long")
        ),
    )
    steps_df = seed_df.select(
        panel.entity,
        posexplode(F.slice(series, 3, horizon)).alias("_step", "predicted_count"),
    )
    return steps_df.select(
        panel.entity,
        (col("_step") + 1).alias("horizon"),
        (col("_step") + panel.next_year).alias("year"),
        "predicted_count",
    )
