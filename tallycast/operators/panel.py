"""Aggregate incidents into a yearly panel with one row per location and year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    explode,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from tallycast.errors import NotEnoughHistoryError
from tallycast.operators.cleaning import select_incident_facts
from tallycast.settings import INCIDENT_LOG, LOCATION, LogLayout
from tallycast.workspace import materialize

COUNT_COLUMNS = ("incident_count", "injury_count", "damage_count", "collision_count")
QUARTER_COUNT_COLUMNS = ("q1_count", "q2_count", "q3_count", "q4_count")
RATE_COLUMNS = ("injury_rate", "damage_rate", "collision_rate")
MEASURE_COLUMNS = (
    *COUNT_COLUMNS,
    "peak_month",
    "peak_day",
    *QUARTER_COUNT_COLUMNS,
    *RATE_COLUMNS,
)

# The cleaned incident columns that the aggregation reads, in addition to the entity.
AGGREGATION_INPUT_COLUMNS = (
    "year",
    "month",
    "day_of_week",
    "has_injury",
    "has_vehicle_damage",
    "is_collision",
)

_MONTH_COUNT_EXPRS = {
    f"month_{month}_count": f"count_if(month = {month})" for month in range(1, 13)
}
_WEEKDAY_COUNT_EXPRS = {
    f"weekday_{day}_count": f"count_if(day_of_week = {day})" for day in range(7)
}
_COUNT_EXPRS = {
    "incident_count": "count(*)",
    "injury_count": "sum(has_injury)",
    "damage_count": "sum(has_vehicle_damage)",
    "collision_count": "sum(is_collision)",
    **_MONTH_COUNT_EXPRS,
    **_WEEKDAY_COUNT_EXPRS,
}


def count_aggregates() -> list[Column]:
    """Return the count aggregates over cleaned incidents from which all panel measures are derived.

    Counting each month and weekday, instead of computing their mode, keeps the aggregation state
    fixed-size and additive, so late-arriving incidents can be merged into a stored row.
    """
    return [expr(f"{aggregate} AS {name}") for name, aggregate in _COUNT_EXPRS.items()]


def with_measures(counts_df: DataFrame) -> DataFrame:
    """Derive peaks, quarterly counts and rates from ``count_aggregates``. Tied peaks resolve to the earliest."""
    month_counts = array(*_MONTH_COUNT_EXPRS)
    weekday_counts = array(*_WEEKDAY_COUNT_EXPRS)
    measures = {
        "peak_month": array_position(month_counts, array_max(month_counts)).cast("int"),
        "peak_day": array_position(weekday_counts, array_max(weekday_counts)).cast(
            "int"
        )
        - 1,
    }
    for quarter, name in enumerate(QUARTER_COUNT_COLUMNS):
        measures[name] = expr(
            " + ".join(list(_MONTH_COUNT_EXPRS)[3 * quarter : 3 * quarter + 3])
        )
    for rate, count in zip(RATE_COLUMNS, COUNT_COLUMNS[1:], strict=True):
        measures[rate] = col(count) / col("incident_count")
    return counts_df.withColumns(measures)


def aggregate_incidents(
    incidents: DataFrame,
    entity: str = LOCATION,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute counts, peaks, quarterly counts, rates and any ``extra_aggregates`` per observed entity and year."""
    counts_df = incidents.groupBy(entity, "year").agg(
        *count_aggregates(), *extra_aggregates
    )
    extra_columns = [
        name
        for name in counts_df.columns
        if name not in (entity, "year", *_COUNT_EXPRS)
    ]
    return with_measures(counts_df).select(
        entity, "year", *MEASURE_COLUMNS, *extra_columns
    )


def aggregate_reports(
    reports: DataFrame, layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Clean and deduplicate raw reports, then apply ``aggregate_incidents``."""
    return aggregate_incidents(
        select_incident_facts(
            reports, [layout.entity, *AGGREGATION_INPUT_COLUMNS], layout
        ),
        layout.entity,
    )


def count_incidents(
    reports: DataFrame, keys: Sequence[str], layout: LogLayout = INCIDENT_LOG
) -> DataFrame:
    """Clean raw reports and compute only ``incident_count``, grouped by ``keys`` such as the entity or ``year``."""
    return (
        select_incident_facts(reports, keys, layout)
        .groupBy(*keys)
        .agg(F.count("*").alias("incident_count"))
    )


def entity_year_window(entity: str = LOCATION) -> WindowSpec:
    """Return a window by entity, ordered by year. A partition has one row per year, whatever its incident volume."""
    return Window.partitionBy(entity).orderBy("year")


@dataclass(frozen=True)
class Panel:
    """The observed entity-year rows, together with the years in which any entity has an incident."""

    observed: DataFrame
    years: tuple[int, ...]
    entity: str = LOCATION

    @classmethod
    def from_reports(
        cls, reports: DataFrame, layout: LogLayout = INCIDENT_LOG
    ) -> Panel:
        """Build a panel from raw reports."""
        return cls.of(aggregate_reports(reports, layout), layout.entity)

    @classmethod
    def of(cls, observed: DataFrame, entity: str = LOCATION) -> Panel:
        """Build a panel from aggregated rows, materialising them so that the source log is scanned only once."""
        observed = materialize(observed)
        years = observed.agg(collect_set("year")).first()[0]
        return cls(observed, tuple(sorted(years)), entity)

    @property
    def key(self) -> tuple[str, str]:
        return (self.entity, "year")

    @property
    def first_year(self) -> int:
        """The first year with an incident, or 0 for an empty panel."""
        return min(self.years, default=0)

    @property
    def latest_year(self) -> int:
        """The last year with an incident, or 0 for an empty panel."""
        return max(self.years, default=0)

    @property
    def next_year(self) -> int:
        return self.latest_year + 1

    def before(self, year: int) -> Panel:
        """Return the panel filtered to the years before ``year``."""
        prior_years = tuple(
            panel_year for panel_year in self.years if panel_year < year
        )
        return Panel(self.observed.filter(col("year") < year), prior_years, self.entity)

    def extended(self, next_year_df: DataFrame) -> Panel:
        """Return the panel with ``next_year_df`` appended as the next year, keeping only that DataFrame's columns."""
        observed = self.observed.select(*next_year_df.columns).unionByName(next_year_df)
        return Panel(observed, (*self.years, self.next_year), self.entity)

    def require_years(self, min_years: int, purpose: str) -> None:
        """Raise ``NotEnoughHistoryError`` if the panel has fewer than ``min_years`` years."""
        if len(self.years) < min_years:
            raise NotEnoughHistoryError(
                f"At least {min_years} years with incidents are needed ({purpose}); found {list(self.years)}"
            )

    def dense(self) -> DataFrame:
        """Return a row for every entity in each of ``years``. Gap rows are zero-filled and have ``is_gap`` set.

        Each observed row explodes into its own year and the missing years up to the entity's next row; the
        first row also covers earlier years. This avoids a cross join, and later windows reuse the shuffle by entity.
        """
        all_years = lit(list(self.years)).cast("array<int>")
        year_index = array_position(all_years, col("year")).cast("int")
        window = entity_year_window(self.entity)
        ranges_df = self.observed.withColumns(
            {
                "_start": when(row_number().over(window) == 1, 1).otherwise(year_index),
                "_stop": lead(year_index, 1, len(self.years) + 1).over(window),
            }
        )
        covered_years = F.slice(all_years, col("_start"), col("_stop") - col("_start"))
        measures = [name for name in self.observed.columns if name not in self.key]
        return ranges_df.withColumn("_year", explode(covered_years)).select(
            self.entity,
            col("_year").alias("year"),
            *(expr(f"if(_year = year, `{name}`, 0) AS `{name}`") for name in measures),
            expr("_year != year AS is_gap"),
        )
