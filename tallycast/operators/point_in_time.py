"""Point-in-time features computed from prior years only.

Many of the 66 panel features leak data from the target year, so holdout metrics based on them say
little about forecast accuracy. These eleven features are leakage-free, and the forecast row is built
with the same logic as the training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, log1p, stddev_samp, when

from tallycast.operators.catalogue import LAGS
from tallycast.operators.panel import Panel, entity_year_window
from tallycast.settings import TARGET

PRIOR_FEATURES = (
    *(f"incident_count_lag{lag}" for lag in LAGS),
    "prior_trend",
    "prior_weighted_trend",
    "prior_years",
    "prior_mean",
    "prior_std",
    "prior_max",
    "prior_min",
    "prior_cv",
)


def prior_feature_panel(panel: Panel) -> DataFrame:
    """Return the dense panel with ``PRIOR_FEATURES``, plus a next-year row per entity with a null count."""
    counts = panel.observed.select(panel.entity, "year", TARGET)
    dense_counts = Panel(counts, (*panel.years, panel.next_year), panel.entity).dense()
    entity_window = entity_year_window(panel.entity)
    prior_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    nonzero_count = when(col(TARGET) > 0, col(TARGET))
    windowed = dense_counts.withColumns(
        {
            **{
                f"incident_count_lag{lag}": F.lag(TARGET, lag).over(entity_window)
                for lag in LAGS
            },
            "prior_years": count(nonzero_count).over(prior_window),
            "prior_mean": avg(nonzero_count).over(prior_window),
            "prior_std": stddev_samp(nonzero_count).over(prior_window),
            "prior_max": F.max(nonzero_count).over(prior_window),
            "prior_min": F.min(nonzero_count).over(prior_window),
        }
    )
    trend = expr("incident_count_lag1 - incident_count_lag2")
    features = windowed.withColumns(
        {
            TARGET: when(col("year") < panel.next_year, col(TARGET)),
            "prior_trend": trend,
            "prior_weighted_trend": trend * log1p("incident_count_lag1"),
            "prior_cv": expr("prior_std / (prior_mean + 1)"),
        }
    )
    return features.select(panel.entity, "year", TARGET, *PRIOR_FEATURES).fillna(
        0, PRIOR_FEATURES
    )
