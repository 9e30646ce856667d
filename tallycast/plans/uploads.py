"""Jobs that validate and ingest the CSV files uploaded by branch offices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.dates import CALENDAR_COLUMNS
from tallycast.operators import uploads
from tallycast.operators.cleaning import clean_incidents
from tallycast.settings import INCIDENT_LOG
from tallycast.sources.exports import write_tables
from tallycast.sources.tables import read_table
from tallycast.sources.upload_folders import read_uploads
from tallycast.workspace import resolve_output_folder, materialize_as_parquet

logger = logging.getLogger(__name__)

# Columns returned by the ingestion jobs. The stored table also includes any extra columns from the source files.
OUTPUT_COLUMNS = (
    *INCIDENT_LOG.expected_columns,
    "description",
    *CALENDAR_COLUMNS,
    *INCIDENT_LOG.flags,
)


def validate_incident_files(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Validate each upload's header and record lengths, so problems can be reported to the office before ingestion."""
    return uploads.check_uploads(_load_uploads(spark, data_dir, csv_folder))


def skipped_upload_report(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Return the files and records that ingestion would skip, with the reason for each."""
    return uploads.get_skipped_input(
        uploads.parse_uploads(_load_uploads(spark, data_dir, csv_folder))
    )


def ingest_incident_files(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest uploads with differing headers into one clean log, deduplicated across files.

    Reads the files in ``csv_folder`` if given, otherwise the ``incident_files`` table.
    Writes ``incidents``, with the union of all files' columns, and ``skipped``.
    """
    parsed_df = materialize_as_parquet(
        uploads.parse_uploads(_load_uploads(spark, data_dir, csv_folder)), "uploads"
    )
    incidents_df = clean_incidents(uploads.get_accepted_reports(parsed_df))
    output_tables = write_tables(
        resolve_output_folder(spark, "ingest_incident_files", output_dir),
        incidents=uploads.expand_extra_fields(
            incidents_df, uploads.get_extra_column_names(parsed_df)
        ),
        skipped=uploads.get_skipped_input(parsed_df),
    )
    skip_counts_by_reason = dict(
        output_tables["skipped"].groupBy("reason").count().collect()
    )
    if skip_counts_by_reason:
        logger.warning("Skipped files and records by reason: %s", skip_counts_by_reason)
    return output_tables["incidents"].select(*OUTPUT_COLUMNS)


def _load_uploads(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    return (
        read_uploads(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "incident_files")
    )
