"""Shared loaders that read job inputs from a data directory.

Cleaning the log is by far the most expensive step. A directory may therefore contain the precomputed output
of ``location_year_panel`` instead of ``incidents``, and jobs that need only yearly aggregates then read that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.learning.forecasting import FeatureTable
from tallycast.operators.panel import (
    MEASURE_COLUMNS,
    Panel,
    count_incidents,
    aggregate_reports,
)
from tallycast.settings import LOCATION, TARGET
from tallycast.sources.logs import read_log
from tallycast.sources.tables import has_table, read_table, table_path

_INCIDENTS_TABLE = "incidents"
_PANEL_TABLE = "location_year_panel"


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw incident log."""
    return read_log(spark, table_path(data_dir, _INCIDENTS_TABLE))


def load_yearly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load counts, peak month and weekday, quarterly counts and rates for each location-year with incidents."""
    if _has_panel_only(spark, data_dir):
        return read_table(spark, data_dir, _PANEL_TABLE).select(
            LOCATION, "year", *MEASURE_COLUMNS
        )
    return aggregate_reports(load_reports(spark, data_dir))


def load_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the incident count for each location-year with incidents."""
    if _has_panel_only(spark, data_dir):
        return read_table(spark, data_dir, _PANEL_TABLE).select(
            LOCATION, "year", TARGET
        )
    return count_incidents(load_reports(spark, data_dir), [LOCATION, "year"])


def load_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the yearly panel with all measures."""
    return Panel.of(load_yearly_measures(spark, data_dir))


def load_count_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the yearly panel with ``incident_count`` only."""
    return Panel.of(load_yearly_counts(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Load the feature panel for model training."""
    return FeatureTable.of(load_panel(spark, data_dir))


def _has_panel_only(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the panel exists without a raw log. A panel stored alongside a log may be stale."""
    return not has_table(spark, data_dir, _INCIDENTS_TABLE) and has_table(
        spark, data_dir, _PANEL_TABLE
    )
