"""Jobs that profile the incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import profiling
from tallycast.operators.panel import count_incidents
from tallycast.plans.inputs import load_count_panel, load_reports


def incident_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean log in one row: incidents, date range, locations, years and expected panel size."""
    return profiling.log_profile(load_reports(spark, data_dir))


def location_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by total incident count across all years."""
    return profiling.ranked_locations(load_reports(spark, data_dir))


def yearly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per calendar year."""
    return count_incidents(load_reports(spark, data_dir), ["year"]).orderBy("year")


def location_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the yearly change due to locations opening, pausing or closing, which lag features cannot predict."""
    return profiling.turnover(load_count_panel(spark, data_dir))


def approx_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incident and location counts per year, to size a run without the cost of deduplication."""
    return profiling.estimated_yearly_sizes(load_reports(spark, data_dir))


def approx_busiest_locations(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Return the locations that account for at least ``min_share`` of all valid reports, including duplicates."""
    return profiling.frequent_locations(load_reports(spark, data_dir), min_share)
