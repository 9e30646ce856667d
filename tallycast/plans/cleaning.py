"""Jobs that clean the raw incident log and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import audits
from tallycast.operators.cleaning import clean_incidents, get_rejected_reports
from tallycast.plans.inputs import load_reports
from tallycast.sources.exports import write_tables
from tallycast.workspace import resolve_output_folder


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw log into one row per incident, with calendar columns and injury, damage and collision flags."""
    return clean_incidents(load_reports(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts: loaded rows equal the sum of rejected, duplicate and retained rows."""
    return audits.reconcile_row_counts(load_reports(spark, data_dir))


def quarantine_incidents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write reports without a valid date or location to ``quarantine`` for manual correction."""
    output_path = resolve_output_folder(spark, "quarantine_incidents", output_dir)
    return write_tables(
        output_path, quarantine=get_rejected_reports(load_reports(spark, data_dir))
    )["quarantine"]


def duplicate_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with duplicate reports. The log has no unique ID, so some may be distinct events."""
    return audits.find_duplicate_reports(load_reports(spark, data_dir))


def near_duplicate_report(
    spark: SparkSession, data_dir: str, *, varying: str = "g_time"
) -> DataFrame:
    """Return incidents that differ only in ``varying`` (time by default). They count separately but may be duplicates."""
    return audits.find_near_duplicates(load_reports(spark, data_dir), varying)


def category_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag assigned to each category value, exposing false positives such as ``Not injured``."""
    return audits.summarize_category_flags(load_reports(spark, data_dir))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspelled location names. Each variant splits a location's history and is forecast separately."""
    return audits.find_name_variants(load_reports(spark, data_dir))


def year_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which years are missing or partial. Lags skip a missing year, and a partial year looks like a decline."""
    return audits.year_coverage(load_reports(spark, data_dir))
