"""Build the 66 features for each location-year, and the input rows for next year's forecast.

An expression is null when it references a year that does not exist. Nulls propagate through
downstream expressions and are filled with 0 only in the final step. Filling them earlier would, for
example, turn the difference between last year and a missing year into last year's count.

All windows share one shuffle and one sort. Row-level expressions are SQL strings keyed by feature
name, so panel rows and next-year rows use the same definitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, least, lit, stddev_samp, when

from tallycast.operators import catalogue
from tallycast.operators.panel import (
    COUNT_COLUMNS,
    QUARTER_COUNT_COLUMNS,
    RATE_COLUMNS,
    Panel,
    entity_year_window,
)
from tallycast.settings import LOCATION, TARGET

GROWTH_CAP = 5.0

_LAG_TRANSFORM_EXPRS = {
    **{f"lag{lag}_log": f"log1p(incident_count_lag{lag})" for lag in catalogue.LAGS},
    **{f"lag{lag}_sqrt": f"sqrt(incident_count_lag{lag})" for lag in catalogue.LAGS},
    "lag1_squared": "pow(incident_count_lag1, 2)",
    "lag1_cubed": "pow(incident_count_lag1, 3)",
}
_MOMENTUM_EXPRS = {
    "lag_diff_12": "incident_count_lag1 - incident_count_lag2",
    "lag_diff_23": "incident_count_lag2 - incident_count_lag3",
}
_VARIATION_EXPRS = {"cv": "hist_std_incidents / (hist_mean_incidents + 1)"}
_INTERACTION_EXPRS = {
    "weighted_trend": "incident_trend * log1p(incident_count_lag1)",
    "trend_magnitude": "abs(incident_trend) * double(incident_count_lag1)",
    "trend_x_lag1": "incident_trend * double(incident_count_lag1)",
    "lag1_x_mean": "incident_count_lag1 * hist_mean_incidents",
    "lag1_to_mean_ratio": "incident_count_lag1 / (hist_mean_incidents + 1)",
    "lag1_to_max_ratio": "incident_count_lag1 / (hist_max_incidents + 1)",
}
_QUARTER_SQUARED_DEVIATIONS_EXPR = " + ".join(
    f"pow({quarter} - incident_count / 4, 2)" for quarter in QUARTER_COUNT_COLUMNS
)
_SEASONAL_EXPRS = {
    "peak_quarter_count": "greatest(q1_count, q2_count, q3_count, q4_count)",
    "seasonal_variance": f"({_QUARTER_SQUARED_DEVIATIONS_EXPR}) / 3",
    "h1_proportion": "try_divide(q1_count + q2_count, incident_count)",
    "h2_proportion": "try_divide(q3_count + q4_count, incident_count)",
    "q4_proportion": "try_divide(q4_count, incident_count)",
}
_FLAG_EXPRS = {
    "high_volume_flag": "int(incident_count_lag1 > 1.5 * hist_mean_incidents)",
    "low_volume_flag": "int(incident_count_lag1 < 0.5 * hist_mean_incidents)",
    "trend_positive_flag": "int(incident_trend > 0)",
    "trend_negative_flag": "int(incident_trend < 0)",
}

# Advance one year: the latest counts become lag 1, and each incident count lag shifts by one.
_SHIFTED_LAG_EXPRS = {
    **{f"{count}_lag1": count for count in COUNT_COLUMNS},
    "incident_count_lag2": "incident_count_lag1",
    "incident_count_lag3": "incident_count_lag2",
}
_FIXED_WINDOW_MEAN_EXPRS = {
    "incident_rolling_avg_2y": "(incident_count_lag1 + incident_count_lag2) / 2",
    "incident_rolling_avg_3y": "(incident_count_lag1 + incident_count_lag2 + incident_count_lag3) / 3",
}


def with_lags(dense: DataFrame, entity: str = LOCATION, max_lag: int = 3) -> DataFrame:
    """Add count lags up to ``max_lag``, lag-1 rates, and transforms of the lagged incident count.

    Downstream features require three lags, so if ``max_lag`` is smaller the remaining lags are set to 0.
    Measures missing from ``dense`` are skipped.
    """
    if max_lag < 1:
        raise ValueError(f"max_lag must be at least 1, not {max_lag}")
    window = entity_year_window(entity)
    lag_exprs = {
        f"{measure}_lag{lag}": (
            F.lag(measure, lag).over(window) if lag <= max_lag else lit(0).cast("long")
        )
        for measure, lag in catalogue.lagged_measures(max_lag)
        if measure in dense.columns
    }
    return _with_derived_columns(dense.withColumns(lag_exprs), _LAG_TRANSFORM_EXPRS)


def with_trends(dense: DataFrame, entity: str = LOCATION) -> DataFrame:
    """Add rolling means of the prior two and three years, year-over-year change, acceleration and capped growth."""
    window = entity_year_window(entity)
    count = col(TARGET)
    lag1 = F.lag(TARGET, 1).over(window)
    lag2 = F.lag(TARGET, 2).over(window)
    growth = when(lag1 > 0, least(count / lag1 - 1, lit(GROWTH_CAP))).when(
        count > lag1, GROWTH_CAP
    )
    return dense.withColumns(
        {
            "incident_rolling_avg_2y": avg(count).over(window.rowsBetween(-2, -1)),
            "incident_rolling_avg_3y": avg(count).over(window.rowsBetween(-3, -1)),
            "incident_trend": count - lag1,
            "trend_acceleration": count - lag1 - coalesce(lag1 - lag2, lit(0)),
            "yoy_pct_change": growth,
        }
    )


def with_momentum(lagged: DataFrame) -> DataFrame:
    """Add the differences between consecutive lags."""
    return _with_derived_columns(lagged, _MOMENTUM_EXPRS)


def compute_history_stats(observed_df: DataFrame, entity: str = LOCATION) -> DataFrame:
    """Compute each entity's incident count statistics and mean rates over the years in which it has incidents."""
    aggregates = _history_aggregates(col, lambda aggregate: aggregate)
    stats_df = observed_df.groupBy(entity).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _with_derived_columns(stats_df, _VARIATION_EXPRS)


def with_history(dense: DataFrame, entity: str = LOCATION) -> DataFrame:
    """Add the ``compute_history_stats`` columns to each row. They cover all the entity's years, even later ones."""
    unbounded_window = entity_year_window(entity).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = _history_aggregates(
        lambda name: when(~col("is_gap"), col(name)),
        lambda aggregate: aggregate.over(unbounded_window),
    )
    return _with_derived_columns(dense.withColumns(aggregates), _VARIATION_EXPRS)


def with_interactions(rows: DataFrame) -> DataFrame:
    """Add interaction features: products and ratios of the trend, the lag-1 count and historical statistics."""
    return _with_derived_columns(rows, _INTERACTION_EXPRS)


def with_season(rows: DataFrame) -> DataFrame:
    """Add quarterly seasonality features, and flags for high or low volume and trend direction."""
    return _with_derived_columns(rows, _SEASONAL_EXPRS | _FLAG_EXPRS)


def build_trend_panel(panel: Panel) -> DataFrame:
    """Build only the lag and trend features of ``feature_panel``. Requires only incident counts in the panel."""
    rows = (
        panel.dense()
        .transform(with_lags, panel.entity)
        .transform(with_trends, panel.entity)
    )
    return _fill_nulls_with_zero(with_momentum(rows), panel)


def feature_panel(panel: Panel, max_lag: int = 3) -> DataFrame:
    """Build one row per entity and year with ``incident_count`` and all features, filling nulls with 0."""
    rows = (
        panel.dense()
        .transform(with_lags, panel.entity, max_lag)
        .transform(with_trends, panel.entity)
        .transform(with_momentum)
        .transform(with_history, panel.entity)
        .transform(with_interactions)
        .transform(with_season)
    )
    return _fill_nulls_with_zero(rows, panel)


def build_next_year_rows(
    latest_df: DataFrame, year: int, entity: str = LOCATION, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the forecast input rows for ``year`` from each entity's latest feature panel row.

    Lags shift by one year and the features derived from them are recomputed. Trend, history and seasonal
    features are carried forward unchanged, as are the ``keep`` columns. The other 27 features are omitted
    and default to 0 for models that use them.
    """
    shifted_df = _with_derived_columns(latest_df, _SHIFTED_LAG_EXPRS)
    rows = _with_derived_columns(
        shifted_df,
        _LAG_TRANSFORM_EXPRS
        | _FIXED_WINDOW_MEAN_EXPRS
        | _MOMENTUM_EXPRS
        | _INTERACTION_EXPRS
        | _FLAG_EXPRS,
    )
    return rows.select(
        entity, lit(year).alias("year"), *keep, *catalogue.NEXT_YEAR_FEATURES
    )


def future_panel(panel: Panel) -> DataFrame:
    """Build next year's forecast input row for every entity in the panel, using ``build_next_year_rows``."""
    latest_df = feature_panel(panel).filter(col("year") == panel.latest_year)
    return build_next_year_rows(latest_df, panel.next_year, panel.entity)


def _fill_nulls_with_zero(rows: DataFrame, panel: Panel) -> DataFrame:
    features_df = rows.drop("is_gap")
    return features_df.fillna(
        0, [name for name in features_df.columns if name not in panel.key]
    )


def _with_derived_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def _history_aggregates(
    get_measure: Callable[[str], Column], per_entity: Callable[[Column], Column]
) -> dict[str, Column]:
    """Build the history aggregates. ``get_measure`` reads observed values; ``per_entity`` scopes each aggregate."""
    count = get_measure(TARGET)
    return {
        "hist_mean_incidents": per_entity(avg(count)),
        "hist_std_incidents": coalesce(per_entity(stddev_samp(count)), lit(0.0)),
        "hist_total_incidents": per_entity(F.sum(count)),
        "hist_max_incidents": per_entity(F.max(count)),
        "hist_min_incidents": per_entity(F.min(count)),
        **{
            f"hist_avg_{rate}": per_entity(avg(get_measure(rate)))
            for rate in RATE_COLUMNS
        },
    }
