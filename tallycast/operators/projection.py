"""Project year-to-date incident counts to year end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when

from tallycast.operators.cleaning import select_incident_facts
from tallycast.settings import INCIDENT_LOG, LEVEL_DRIFT, TARGET, LogLayout
from tallycast.workspace import materialize

# Number of incidents at which an entity's own seasonality has the same weight as the global seasonality.
SEASONAL_PRIOR_WEIGHT = 100

_MID_YEAR = (6, 30)


def project_to_year_end(
    reports: DataFrame, cutoff: date | None = None, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Return ``year``, ``count_to_date``, ``projected_count`` and ``incident_count`` per entity seen by ``cutoff``.

    The cutoff defaults to 30 June of the latest year, and the projection uses no data after it. The share of incidents
    remaining in the cutoff year is estimated from prior years. It is applied to an annual level that blends the
    year-to-date rate with last year's count; the higher an entity's volume, the more weight its current rate gets.
    An entity with no incidents in the year to date is assumed to be closed.
    """
    month, day = (cutoff.month, cutoff.day) if cutoff else _MID_YEAR
    incidents = select_incident_facts(
        reports, [layout.entity, "year", "month", "day"], layout
    )
    is_ytd = 100 * col("month") + col("day") <= 100 * month + day
    count_exprs = count_if(is_ytd).alias("early"), count("*").alias("all")
    yearly_counts = materialize(
        incidents.groupBy(layout.entity, "year").agg(*count_exprs)
    )
    totals = (
        yearly_counts.groupBy("year")
        .agg(F.sum("early").alias("early"), F.sum("all").alias("all"))
        .collect()
    )
    cutoff = cutoff or date(max((row.year for row in totals), default=1), month, day)
    prior_totals = [row for row in totals if row.year < cutoff.year]
    previous_year = max((row.year for row in prior_totals), default=None)

    year_end = date(cutoff.year, 12, 31)
    calendar_share = (year_end - cutoff).days / year_end.timetuple().tm_yday
    global_share = _estimate_remaining_share(
        sum(row.early for row in prior_totals),
        sum(row.all for row in prior_totals),
        calendar_share,
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_cutoff_year = col("year") == cutoff.year
    is_prior_year = col("year") < cutoff.year
    ytd_count = sum_if("early", is_cutoff_year)
    last_year_count = sum_if("all", col("year") == previous_year)
    remaining_share = _estimate_remaining_share(
        sum_if("early", is_prior_year), sum_if("all", is_prior_year), global_share
    )
    # Weight of last year's count in equivalent years of observation, accounting for sampling noise and level drift.
    last_year_weight = when(
        (last_year_count > 0) & (ytd_count > 0),
        1 / (1 + LEVEL_DRIFT**2 * last_year_count),
    ).otherwise(0.0)
    annual_level = (ytd_count + last_year_weight * last_year_count) / (
        1 - remaining_share + last_year_weight
    )
    projected = yearly_counts.groupBy(layout.entity).agg(
        lit(cutoff.year).alias("year"),
        ytd_count.alias("count_to_date"),
        (ytd_count + floor(remaining_share * annual_level + 0.5)).alias(
            "projected_count"
        ),
        sum_if("all", is_cutoff_year).alias(TARGET),
        (ytd_count + sum_if("all", is_prior_year)).alias("_seen"),
    )
    return projected.filter("_seen > 0").drop("_seen")


def _estimate_remaining_share[Number: (Column, float)](
    ytd_count: Number, total_count: Number, prior_share: float
) -> Number:
    """Estimate the share of incidents after the cutoff day, shrinking towards ``prior_share`` for small samples."""
    return (total_count - ytd_count + SEASONAL_PRIOR_WEIGHT * prior_share) / (
        total_count + SEASONAL_PRIOR_WEIGHT
    )
