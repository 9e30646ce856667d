"""Strict date parsing and calendar parts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    lit,
    month,
    quarter,
    raise_error,
    replace,
    weekday,
    weekofyear,
    when,
    year,
)

# Full match of year/month/day in ASCII digits, with optional zero padding for month and day. Year 0000 is rejected.
_SLASH_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"

_CALENDAR_EXTRACTORS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "day_of_week": weekday,
    "quarter": quarter,
    "week_of_year": weekofyear,
}
CALENDAR_COLUMNS = tuple(_CALENDAR_EXTRACTORS)


def parse_date(text: Column) -> Column:
    """Parse a year/month/day string as a date, returning null if it is invalid.

    The cast validates the date and, unlike a format string, does not depend on the session's time parser policy.
    """
    return when(
        text.rlike(_SLASH_DATE_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("date"),
    )


def parse_date_strict(value: Column) -> Column:
    """Convert a date, timestamp, ISO string or year/month/day string to a date. Other non-null values fail the job."""
    text = value.cast("string")
    parse_error = raise_error(concat(lit("Not a date: "), text))
    return when(
        value.isNotNull(),
        coalesce(value.try_cast("date"), parse_date(text), parse_error),
    )


def date_pruning_filter(date_col: Column, start_date: date, end_date: date) -> Column:
    """Build a data-skipping predicate that keeps at least the dates from ``start_date`` to ``end_date``, inclusive.

    Mistyped years can produce very early dates, for which PySpark's date literals fail, so the bounds are passed as
    strings. Parquet pushdown shifts 5 to 14 October 1582 forward, so the lower bound is truncated to the month.
    """
    lower_bound, upper_bound = (
        lit(bound.isoformat()).cast("date")
        for bound in (start_date.replace(day=1), end_date)
    )
    return date_col.between(lower_bound, upper_bound)


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Extract year, month, day, weekday (Monday is 0), quarter and ISO week, keyed by column name."""
    return {
        name: extractor(date_col) for name, extractor in _CALENDAR_EXTRACTORS.items()
    }
