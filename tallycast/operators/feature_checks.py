"""Feature quality checks: invalid values, target leakage, drift and training-serving skew.

Each check explodes its input to one row per feature and aggregates by feature. Partial aggregation
runs map-side, so only one small row per feature and task is shuffled, regardless of table width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    isnan,
    least,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tallycast.functions.columns import column_named
from tallycast.functions.metrics import is_constant
from tallycast.functions.numbers import finite_or_zero, is_finite
from tallycast.operators.catalogue import ALL_FEATURES, ZERO_FILLED_FEATURES
from tallycast.operators.features import feature_panel, future_panel
from tallycast.operators.grouping import with_group_aggregates
from tallycast.operators.panel import Panel
from tallycast.schemas import create_small_df
from tallycast.settings import TARGET

LEAKAGE_CORRELATION_THRESHOLD = 0.99
SKEW_TOLERANCE = 1e-9


def profile_feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Profile each feature: null, NaN, infinite and finite counts, range, mean, and if constant once zero-filled."""
    value = col("_value")
    finite_value = when(is_finite(value), value)
    profile_df = _aggregate_per_feature(
        df.select(posexplode(_to_double_array(features)).alias("_index", "_value")),
        features,
        count_if(value.isNull()).alias("null_count"),
        count_if(isnan(value)).alias("nan_count"),
        count_if(~is_finite(value) & ~isnan(value)).alias("infinite_count"),
        count(finite_value).alias("finite_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
        is_constant(finite_or_zero(value)).alias("is_constant"),
    )
    return profile_df.fillna(
        0, ["null_count", "nan_count", "infinite_count", "finite_count"]
    ).fillna(True)


def compute_target_correlations(
    df: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    threshold: float = LEAKAGE_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Compute each feature's Pearson correlation with the target (null if either is constant) and flag leakage."""
    value = finite_or_zero(col("_value"))
    label = col("_label")
    stddev_product = sqrt(var_pop(value) * var_pop(label))
    # Clamp to [-1, 1], since floating-point error can push a perfect correlation just out of range.
    pearson = greatest(
        least(try_divide(covar_pop(value, label), stddev_product), lit(1.0)), lit(-1.0)
    )
    correlations_df = _aggregate_per_feature(
        df.select(
            column_named(target).cast("double").alias("_label"),
            posexplode(_to_double_array(features)).alias("_index", "_value"),
        ),
        features,
        count("*").alias("row_count"),
        when(
            ~is_constant(value) & ~is_constant(label) & (stddev_product > 0), pearson
        ).alias("correlation"),
    )
    is_flagged = coalesce(F.abs("correlation") >= threshold, lit(False))
    return correlations_df.fillna(0, ["row_count"]).withColumn("flagged", is_flagged)


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], is_held_out: Column
) -> DataFrame:
    """Measure each feature's drift between the training rows and the held-out rows.

    ``mean_shift`` is in training standard deviations, and null for a feature that is constant in training.
    ``below_range`` and ``above_range`` matter most, as tree models cannot extrapolate beyond the training range.
    """
    exploded_df = df.select(
        is_held_out.alias("_held_out"),
        posexplode(_to_double_array(features)).alias("_index", "_value"),
    )
    value = finite_or_zero(col("_value"))
    train = when(~col("_held_out"), value)
    held_out = when(col("_held_out"), value)
    mean_shift = when(
        ~is_constant(train), try_divide(avg(held_out) - avg(train), stddev_pop(train))
    )
    drift_df = _aggregate_per_feature(
        with_group_aggregates(
            exploded_df,
            ["_index"],
            F.min(train).alias("_low"),
            F.max(train).alias("_high"),
        ),
        features,
        avg(train).alias("train_mean"),
        avg(held_out).alias("held_out_mean"),
        mean_shift.alias("mean_shift"),
        count_if(held_out < col("_low")).alias("below_range"),
        count_if(held_out > col("_high")).alias("above_range"),
    )
    return drift_df.fillna(0, ["below_range", "above_range"])


def compute_training_serving_skew(panel: Panel) -> DataFrame:
    """Compare each feature in the latest year's panel rows with the forecast rows built from prior years."""
    forecast_df = future_panel(panel.before(panel.latest_year))
    forecast_df = forecast_df.withColumns(dict.fromkeys(ZERO_FILLED_FEATURES, lit(0)))
    latest_df = feature_panel(panel).filter(col("year") == panel.latest_year)
    feature_array = _to_double_array(ALL_FEATURES)
    joined_df = forecast_df.select(panel.entity, feature_array.alias("_forecast")).join(
        latest_df.select(panel.entity, feature_array.alias("_panel")), panel.entity
    )

    forecast_value = col("_pair._forecast")
    panel_value = col("_pair._panel")
    abs_diff = F.abs(forecast_value - panel_value)
    exceeds_tolerance = abs_diff > SKEW_TOLERANCE * greatest(
        F.abs(panel_value), lit(1.0)
    )
    skew_df = _aggregate_per_feature(
        joined_df.select(
            posexplode(arrays_zip("_forecast", "_panel")).alias("_index", "_pair")
        ),
        ALL_FEATURES,
        count("*").alias("location_count"),
        count_if(exceeds_tolerance).alias("differing_count"),
        avg(forecast_value).alias("forecast_mean"),
        avg(panel_value).alias("panel_mean"),
        avg(when(exceeds_tolerance, abs_diff).otherwise(0.0)).alias("mean_abs_gap"),
    ).fillna(0, ["location_count", "differing_count"])
    is_zero_filled = col("feature").isin(*ZERO_FILLED_FEATURES).alias("zero_filled")
    return skew_df.select("feature", is_zero_filled, *skew_df.columns[1:])


def _to_double_array(features: Sequence[str]) -> Column:
    return array(*map(column_named, features)).cast("array<double>")


def _aggregate_per_feature(
    exploded_df: DataFrame, features: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``_index``, the position in ``features``. Returns one row per feature, even for empty input."""
    names_df = create_small_df(
        exploded_df.sparkSession, enumerate(features), "_index int, feature string"
    )
    return names_df.join(
        exploded_df.groupBy("_index").agg(*aggregates), "_index", "left"
    ).drop("_index")
