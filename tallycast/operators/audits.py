"""Data quality audits that report the effects of cleaning a raw log and the issues that need manual review."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    lower,
    min_by,
    nullif,
    octet_length,
    regexp_replace,
    sequence,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from tallycast.errors import require_columns
from tallycast.functions.columns import column_named
from tallycast.functions.hashing import fingerprint
from tallycast.functions.text import UNKNOWN, or_unknown
from tallycast.operators.cleaning import (
    standardize_reports,
    cleaned_columns,
    has_required_keys,
    select_incident_facts,
    normalize_columns,
    get_valid_reports,
)
from tallycast.operators.grouping import with_group_aggregates
from tallycast.operators.panel import count_incidents
from tallycast.session import with_sort_based_aggregation
from tallycast.settings import INCIDENT_LOG, LogLayout
from tallycast.workspace import materialize


def reconcile_row_counts(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return one row with the counts of loaded, rejected, duplicate and kept reports, computed in a single scan."""
    cleaned_df = standardize_reports(reports, layout)
    counts_df = cleaned_df.groupBy(
        has_required_keys(layout).alias("valid"), fingerprint(cleaned_df.schema)
    ).count()
    row_count = F.col("count")
    is_valid = F.col("valid")
    totals_df = counts_df.agg(
        F.sum(row_count).alias("rows_loaded"),
        F.sum(when(~is_valid, row_count)).alias("dropped_missing_key"),
        F.sum(when(is_valid, row_count - 1)).alias("dropped_duplicate"),
        count_if(is_valid).alias("rows_kept"),
    )
    return totals_df.fillna(0)


def find_duplicate_reports(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return incidents with duplicate reports, with their counts of ``copies`` and distinct ``raw_forms``.

    Uses one shuffle, keyed on all incident columns. Duplicates are pre-aggregated into a count and a set of formats.
    """
    reports = normalize_columns(reports, layout)
    optional_fields = (
        field for field in reports.schema if field.name not in layout.required_columns
    )
    text_cols = {
        field.name: column_named(field.name)
        for field in optional_fields
        if isinstance(field.dataType, StringType)
    }
    valid_df = get_valid_reports(
        reports.select(
            "*",
            _raw_format_signature(reports, text_cols.values(), layout).alias(
                "_raw_form"
            ),
        ),
        layout,
    )
    # Replace missing text with null to reduce shuffle size; the placeholder is restored afterwards.
    nullified_df = valid_df.withColumns(
        {name: nullif(col, lit(UNKNOWN)) for name, col in text_cols.items()}
    )
    # Put high-cardinality keys first to speed up the sort.
    group_keys = dict.fromkeys([layout.entity, layout.date, *reports.columns])
    incidents_df = (
        with_sort_based_aggregation(nullified_df)
        .groupBy(*map(column_named, group_keys))
        .agg(
            F.count("*").alias("_copies"), collect_set("_raw_form").alias("_raw_forms")
        )
    )
    return incidents_df.filter(F.col("_copies") > 1).select(
        *cleaned_columns(valid_df.drop("_raw_form"), layout),
        F.col("_copies").alias("copies"),
        size("_raw_forms").cast("long").alias("raw_forms"),
    )


def find_near_duplicates(
    reports: DataFrame, varying_col: str, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return groups of incidents that differ only in ``varying_col``, with their ``incident_count``."""
    valid_df = get_valid_reports(reports, layout)
    require_columns(valid_df, [varying_col], "event log")
    group_keys = [
        column_named(name) for name in valid_df.columns if name != varying_col
    ]
    counts_df = (
        valid_df.distinct()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("incident_count"))
    )
    return counts_df.filter(F.col("incident_count") > 1)


def summarize_category_flags(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return the flag, incident count and share of incidents for each cleaned value of the three category columns."""
    reports = normalize_columns(reports, layout)
    category_cols = [rule.column for rule in layout.flags.values()]
    missing_cols = {
        name: lit(UNKNOWN) for name in category_cols if name not in reports.columns
    }
    incidents_df = select_incident_facts(
        reports.withColumns(missing_cols), [*category_cols, *layout.flags], layout
    )
    category_structs = [
        struct(
            lit(name).alias("column_name"),
            column_named(name).cast("string").alias("category"),
            F.col(flag).alias("flag"),
        )
        for name, flag in zip(category_cols, layout.flags, strict=True)
    ]
    unpivoted_df = incidents_df.select(inline(array(*category_structs)))
    counts_df = materialize(
        unpivoted_df.groupBy(*unpivoted_df.columns).agg(
            F.count("*").alias("incident_count")
        )
    )
    total_incidents = counts_df.agg(
        F.sum("incident_count") / len(category_structs)
    ).scalar()
    return counts_df.withColumn("share", F.col("incident_count") / total_incidents)


def find_name_variants(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return names that differ from a more frequent ``main_name`` only in case or whitespace, with both counts."""
    name = column_named(layout.entity)
    count = F.col("incident_count")
    normalized_name = lower(trim(regexp_replace(name, r"\s+", " ")))
    counts_df = materialize(
        count_incidents(reports, [layout.entity], layout).withColumn(
            "_folded", normalized_name
        )
    )
    most_frequent_name = min_by(name, struct(-count, name))
    grouped_df = with_group_aggregates(
        counts_df,
        ["_folded"],
        most_frequent_name.alias("main_name"),
        F.max(count).alias("main_count"),
    )
    return grouped_df.filter(name != F.col("main_name")).drop("_folded")


def year_coverage(reports: DataFrame, layout: LogLayout = INCIDENT_LOG) -> DataFrame:
    """Classify each year in the log's date range as ``complete``, ``partial`` (some months) or ``missing``."""
    monthly_df = count_incidents(reports, ["year", "month"], layout)
    yearly_df = materialize(
        monthly_df.groupBy("year").agg(
            F.sum("incident_count").alias("incident_count"),
            F.count("*").alias("month_count"),
        )
    )
    calendar_df = yearly_df.select(
        explode(sequence(F.min("year"), F.max("year"))).alias("year")
    )
    status = when(F.col("month_count") == 12, "complete").when(
        F.col("month_count") > 0, "partial"
    )
    return (
        calendar_df.join(yearly_df, "year", "left")
        .fillna(0)
        .withColumn("status", status.otherwise("missing"))
    )


def _raw_format_signature(
    reports: DataFrame, text_cols: Iterable[Column], layout: LogLayout
) -> Column:
    """Build a signature of how the date and missing ``text_cols`` were written, to distinguish an incident's reports.

    Nulls and fully zero-padded dates are omitted, so the signature is short or empty.
    """
    date = column_named(layout.date)
    missing_markers = [
        when(or_unknown(col) == UNKNOWN, concat(lit(f"{index}="), col))
        for index, col in enumerate(text_cols)
    ]
    if isinstance(reports.schema[layout.date].dataType, StringType):
        return concat_ws(
            "|", when(octet_length(date) != len("yyyy/mm/dd"), date), *missing_markers
        )
    return struct(date, concat_ws("|", *missing_markers))
