"""Clean and deduplicate raw reports into incidents.

A report is valid if it has a parseable date and a location. Other missing strings are filled with
``Unknown``, and reports that match on every column are deduplicated into one incident. Values are
never trimmed or case-folded, and columns not defined in the layout pass through. An input column
that collides with a derived column, such as ``quarter``, is prefixed with ``extra_``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StringType, StructType

from tallycast.errors import require_columns
from tallycast.functions.columns import (
    column_named,
    with_pushdown_barrier,
    with_columns_keeping_existing,
)
from tallycast.functions.dates import calendar_parts, parse_date
from tallycast.functions.hashing import FINGERPRINT, fingerprint
from tallycast.functions.text import is_missing, normalize_name, or_unknown
from tallycast.settings import INCIDENT_LOG, FlagRule, LogLayout


def normalize_columns(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Normalise column names, raising if this creates duplicates or the date or entity column is missing."""
    names = [normalize_name(name) for name in reports.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"The event log has more than one column named {', '.join(duplicates)}"
        )
    renamed_df = reports if names == reports.columns else reports.toDF(*names)
    require_columns(renamed_df, layout.required_columns, "event log")
    return renamed_df


def cleaned_columns(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> list[Column]:
    """Return a cleaning expression for each column of ``reports``. An invalid date or entity becomes null."""
    exprs = []
    for field in reports.schema:
        value = column_named(field.name)
        is_string = isinstance(field.dataType, StringType)
        if field.name == layout.date:
            value = _parse_event_date(reports, layout)
        elif is_string:
            value = (
                when(~is_missing(value), value)
                if field.name == layout.entity
                else or_unknown(value)
            )
        exprs.append(value.alias(field.name))
    return exprs


def standardize_reports(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Normalise column names and apply ``cleaned_columns``, without filtering out invalid reports."""
    reports = normalize_columns(reports, layout)
    if _is_string_column(reports, layout.date):
        reports = reports.withColumn(
            layout.date, with_pushdown_barrier(_parse_event_date(reports, layout))
        )
    return reports.select(*cleaned_columns(reports, layout))


def has_required_keys(layout: LogLayout = INCIDENT_LOG) -> Column:
    """Return a predicate that is true when a cleaned report has a non-null date and entity."""
    return (
        column_named(layout.date).isNotNull() & column_named(layout.entity).isNotNull()
    )


def get_valid_reports(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return the cleaned reports that have a date and an entity. Does not deduplicate or shuffle."""
    return standardize_reports(reports, layout).filter(has_required_keys(layout))


def get_rejected_reports(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return the reports that ``get_valid_reports`` drops, with raw values and the first matching ``reason``."""
    reports = normalize_columns(reports, layout)
    reason = (
        when(_is_blank(reports, layout.date), "missing_date")
        .when(_parse_event_date(reports, layout).isNull(), "invalid_date")
        .when(_is_blank(reports, layout.entity), "missing_location")
    )
    return with_columns_keeping_existing(
        reports.filter(reason.isNotNull()), {"reason": reason}
    )


def with_calendar_and_flags(
    incidents: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Add the six calendar columns and the injury, damage and collision flags to cleaned rows."""
    return with_columns_keeping_existing(
        incidents,
        calendar_parts(column_named(layout.date))
        | _build_flag_columns(incidents, layout),
    )


def clean_incidents(reports: DataFrame, layout: LogLayout = INCIDENT_LOG) -> DataFrame:
    """Deduplicate valid reports to one row per incident, and add calendar columns and flags.

    The only shuffle is keyed on all columns, so a high-volume location does not cause skew, and
    duplicates are removed map-side first.
    """
    return with_calendar_and_flags(
        get_valid_reports(reports, layout).distinct(), layout
    )


def select_incident_facts(
    reports: DataFrame, columns: Sequence[str], layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return only the given ``columns`` of ``clean_incidents``, for jobs that aggregate incidents.

    Deduplication still considers the other columns, but only their fingerprint is shuffled, so shuffle
    size does not grow with description length. ``columns`` may include ``FINGERPRINT``.
    """
    valid_df = get_valid_reports(reports, layout)
    calendar_exprs = calendar_parts(column_named(layout.date))
    # Encode set flags as null for the shuffle. Spark stores a row's nulls in one bitmap, which compresses better.
    encoded_flags = {
        name: when(flag == 0, 0)
        for name, flag in _build_flag_columns(valid_df, layout).items()
        if name in columns
    }
    dedup_keys = dict.fromkeys(
        [
            *encoded_flags,
            FINGERPRINT,
            layout.date,
            *(name for name in columns if name not in calendar_exprs),
        ]
    )
    # Skip hashing a date or entity that is already a deduplication key, unless the caller selects the fingerprint.
    unhashed_columns = (
        ()
        if FINGERPRINT in columns
        else dedup_keys.keys() & set(layout.required_columns)
    )
    hash_schema = StructType(
        [field for field in valid_df.schema if field.name not in unhashed_columns]
    )
    facts_df = valid_df.withColumns(
        {FINGERPRINT: fingerprint(hash_schema)} | encoded_flags
    )
    # Unlike distinct, groupBy preserves this column order, which keeps the low-cardinality columns adjacent.
    incidents = facts_df.groupBy(*map(column_named, dedup_keys)).agg({})
    decoded_flags = {name: coalesce(name, lit(1)) for name in encoded_flags}
    return incidents.withColumns(calendar_exprs | decoded_flags).select(
        *map(column_named, columns)
    )


def _build_flag_columns(cleaned_df: DataFrame, layout: LogLayout) -> dict[str, Column]:
    return {
        name: (
            _flag_value(rule, column_named(rule.column))
            if rule.column in cleaned_df.columns
            else lit(0)
        )
        for name, rule in layout.flags.items()
    }


def _flag_value(rule: FlagRule, category: Column) -> Column:
    """Return 1 where ``category`` matches the rule, otherwise 0."""
    text = category.cast("string")
    return when(
        text.contains(rule.phrase) & ~text.isin(list(rule.negatives)), 1
    ).otherwise(0)


def _is_string_column(reports: DataFrame, name: str) -> bool:
    return isinstance(reports.schema[name].dataType, StringType)


def _is_blank(reports: DataFrame, name: str) -> Column:
    return (
        is_missing(column_named(name))
        if _is_string_column(reports, name)
        else column_named(name).isNull()
    )


def _parse_event_date(reports: DataFrame, layout: LogLayout) -> Column:
    value = column_named(layout.date)
    return (
        parse_date(value)
        if _is_string_column(reports, layout.date)
        else value.cast("date")
    )
