"""Feature names grouped by family and point-in-time availability, plus the default feature set."""

from __future__ import annotations

from collections.abc import Collection

from tallycast.operators.panel import COUNT_COLUMNS, MEASURE_COLUMNS, RATE_COLUMNS
from tallycast.settings import TARGET

LAGS = (1, 2, 3)


def lagged_measures(max_lag: int = 3) -> list[tuple[str, int]]:
    """Return (measure, lag) pairs in column order: counts at every lag (at least three) and rates at lag 1."""
    higher_lags = [
        (count, lag)
        for lag in range(2, max(max_lag, *LAGS) + 1)
        for count in COUNT_COLUMNS
    ]
    return [(measure, 1) for measure in (*COUNT_COLUMNS, *RATE_COLUMNS)] + higher_lags


SAME_YEAR_MEASURES = tuple(name for name in MEASURE_COLUMNS if name != TARGET)
LAG_FEATURES = (
    *(f"{measure}_lag{lag}" for measure, lag in lagged_measures()),
    *(f"lag{lag}_{transform}" for transform in ("log", "sqrt") for lag in LAGS),
    "lag1_squared",
    "lag1_cubed",
)
ROLLING_MEANS = ("incident_rolling_avg_2y", "incident_rolling_avg_3y")
CHANGE_FEATURES = ("incident_trend", "trend_acceleration", "yoy_pct_change")
MOMENTUM_FEATURES = ("lag_diff_12", "lag_diff_23")
TREND_FEATURES = (*ROLLING_MEANS, *CHANGE_FEATURES, *MOMENTUM_FEATURES)
HISTORY_FEATURES = (
    *(
        f"hist_{statistic}_incidents"
        for statistic in ("mean", "std", "total", "max", "min")
    ),
    *(f"hist_avg_{rate}" for rate in RATE_COLUMNS),
    "cv",
)
INTERACTION_FEATURES = (
    "weighted_trend",
    "trend_magnitude",
    "trend_x_lag1",
    "lag1_x_mean",
    "lag1_to_mean_ratio",
    "lag1_to_max_ratio",
)
SEASONAL_FEATURES = (
    "peak_quarter_count",
    "seasonal_variance",
    "h1_proportion",
    "h2_proportion",
    "q4_proportion",
    "high_volume_flag",
    "low_volume_flag",
    "trend_positive_flag",
    "trend_negative_flag",
)

# The 66 feature columns, in the order they follow the keys and target in the feature panel.
ALL_FEATURES = (
    *SAME_YEAR_MEASURES,
    *LAG_FEATURES,
    *TREND_FEATURES,
    *HISTORY_FEATURES,
    *INTERACTION_FEATURES,
    *SEASONAL_FEATURES,
)

# The 27 features computed from prior years only. The others use the row's own year or the full history.
PAST_ONLY_FEATURES = (*LAG_FEATURES, *ROLLING_MEANS, *MOMENTUM_FEATURES)

# The 27 features missing from next-year rows, followed by the 39 that are available.
ZERO_FILLED_FEATURES = frozenset(
    (
        *SAME_YEAR_MEASURES,
        *(f"{rate}_lag1" for rate in RATE_COLUMNS),
        *(
            f"{count}_lag{lag}"
            for count in COUNT_COLUMNS
            if count != TARGET
            for lag in (2, 3)
        ),
        "lag3_log",
        "lag2_sqrt",
        "lag3_sqrt",
        "h2_proportion",
        "trend_positive_flag",
        "trend_negative_flag",
    )
)
NEXT_YEAR_FEATURES = tuple(
    name for name in ALL_FEATURES if name not in ZERO_FILLED_FEATURES
)

# The 22 default features, by group, used when no features were selected.
DEFAULT_FEATURE_GROUPS = {
    "lag": (
        "incident_count_lag1",
        "incident_count_lag2",
        "injury_count_lag1",
        "damage_count_lag1",
        "lag1_log",
        "lag1_sqrt",
    ),
    "trend": CHANGE_FEATURES,
    "interaction": INTERACTION_FEATURES,
    "history": (
        "hist_mean_incidents",
        "hist_std_incidents",
        "hist_max_incidents",
        "hist_min_incidents",
        *ROLLING_MEANS,
        "cv",
    ),
}
DEFAULT_FEATURES = tuple(
    name for group in DEFAULT_FEATURE_GROUPS.values() for name in group
)


def default_features(columns: Collection[str]) -> list[str]:
    """Return the default features that are present in ``columns``."""
    return [name for name in DEFAULT_FEATURES if name in columns]
