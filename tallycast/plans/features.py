"""Jobs that build the yearly panel, compute its features and audit them.

When a job selects one feature group from the full feature plan, Spark prunes the unused expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallycast.functions.columns import column_named
from tallycast.functions.dates import parse_date_strict
from tallycast.operators import catalogue, feature_checks
from tallycast.operators.cleaning import has_required_keys, normalize_columns
from tallycast.operators.features import (
    feature_panel,
    future_panel,
    compute_history_stats,
    build_trend_panel,
)
from tallycast.operators.panel import Panel
from tallycast.operators.point_in_time import prior_feature_panel
from tallycast.plans.inputs import (
    load_count_panel,
    load_features,
    load_panel,
    load_yearly_measures,
)
from tallycast.settings import LOCATION, TARGET, LogLayout
from tallycast.sources.tables import read_table


def location_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, rates, quarterly counts and the peak month and weekday for each location-year with incidents."""
    return load_yearly_measures(spark, data_dir)


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with missing location-years zero-filled, so that lags are consistent across locations."""
    return load_panel(spark, data_dir).dense()


def build_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every location-year with its incident count and all 66 features."""
    return feature_panel(load_panel(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged counts and rates per location-year, with log, square root and power transforms."""
    return build_feature_panel(spark, data_dir).select(
        LOCATION, "year", *catalogue.LAG_FEATURES
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means, year-over-year change, acceleration, capped growth and momentum."""
    return build_trend_panel(load_count_panel(spark, data_dir)).select(
        LOCATION, "year", TARGET, *catalogue.TREND_FEATURES
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and ratio features that express the size of a change relative to each location."""
    return build_feature_panel(spark, data_dir).select(
        LOCATION, "year", *catalogue.INTERACTION_FEATURES
    )


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location-year's quarterly distribution, with flags for unusual volume and trend direction."""
    return build_feature_panel(spark, data_dir).select(
        LOCATION, "year", *catalogue.SEASONAL_FEATURES
    )


def location_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's count statistics (mean, dispersion, min, max) and mean rates over years with incidents."""
    return compute_history_stats(location_year_panel(spark, data_dir))


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature row used to forecast next year for each location."""
    return future_panel(load_panel(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features computed from prior years only, for every location-year and for next year."""
    return prior_feature_panel(load_count_panel(spark, data_dir))


def custom_log_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "orders",
    entity: str = "o_custkey",
    date: str = "o_orderdate",
) -> DataFrame:
    """Compute yearly counts and trends for any ``table`` of dated events.

    Every row with a non-null entity and date is an event: rows are not deduplicated, and no string is treated as
    missing. An invalid date string fails the job.
    """
    layout = LogLayout(entity=entity, date=date)
    events = normalize_columns(read_table(spark, data_dir, table), layout).filter(
        has_required_keys(layout)
    )
    year = F.year(parse_date_strict(column_named(layout.date)))
    counts = events.groupBy(layout.entity, year.alias("year")).agg(
        count("*").alias(TARGET)
    )
    panel = Panel.of(counts, layout.entity)
    return build_trend_panel(panel).select(
        *panel.key,
        col(TARGET).alias("event_count"),
        col("incident_count_lag1").alias("event_count_lag1"),
        col("incident_trend").alias("event_trend"),
        "yoy_pct_change",
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features whose correlation with the target is high enough to suggest target leakage."""
    panel = load_panel(spark, data_dir)
    after_warm_up = feature_panel(panel).filter(col("year") > panel.first_year)
    return feature_checks.compute_target_correlations(
        after_warm_up, catalogue.ALL_FEATURES
    )


def feature_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training years and the holdout (latest) year."""
    feature_table = load_features(spark, data_dir)
    after_warm_up = feature_table.rows.filter(
        col("year") > feature_table.panel.first_year
    )
    is_latest_year = col("year") == feature_table.panel.latest_year
    return feature_checks.compute_feature_drift(
        after_warm_up, catalogue.ALL_FEATURES, is_latest_year
    )


def forecast_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each feature."""
    return feature_checks.compute_training_serving_skew(load_panel(spark, data_dir))
