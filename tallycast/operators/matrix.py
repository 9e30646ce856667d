"""Prepare training and scoring data from any table with a ``year``, a target and numeric columns."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import NumericType

from tallycast.errors import NotEnoughHistoryError, require_columns
from tallycast.functions.columns import column_named
from tallycast.functions.numbers import finite_or_zero, is_finite, to_label
from tallycast.operators.grouping import get_latest_per_key
from tallycast.settings import INCIDENT_LOG, LOCATION, TARGET

logger = logging.getLogger(__name__)

# Key columns and the raw or log incident count are never features, regardless of the target.
NON_FEATURE_COLUMNS = (
    LOCATION,
    "year",
    INCIDENT_LOG.date,
    TARGET,
    "incident_count_log",
)


def get_candidate_features(
    df: DataFrame, target: str = TARGET, identifiers: Collection[str] = ()
) -> list[str]:
    """Return the numeric columns, excluding ``NON_FEATURE_COLUMNS``, the target and any ``identifiers``."""
    excluded = {*NON_FEATURE_COLUMNS, target, *identifiers}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def find_missing_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the ``features`` missing from ``df``, logging a warning because they will default to 0."""
    columns = set(df.columns)
    missing = [name for name in features if name not in columns]
    if missing:
        logger.warning(
            "The rows lack these model features, which count as 0: %s",
            ", ".join(missing),
        )
    return missing


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns, then ``features`` in order as doubles. Missing or non-finite values become 0."""
    missing = find_missing_features(df, features)
    exprs = [
        (lit(0.0) if name in missing else finite_or_zero(column_named(name))).alias(
            name
        )
        for name in features
    ]
    return df.select(*map(column_named, keep), *exprs)


def get_feature_selection_rows(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the labelled rows, excluding their first year because it has no lag values."""
    labelled_df = df.filter(is_finite(column_named(target)))
    return labelled_df.filter(col("year") > labelled_df.agg(F.min("year")).scalar())


def get_latest_rows(
    df: DataFrame, entity: str = LOCATION, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return each entity's latest row, with its year in ``source_year`` and the table's next year in ``year``."""
    next_year = df.agg(F.max("year") + 1).scalar()
    latest_df = get_latest_per_key(df, [entity], ["year", *tie_break])
    return latest_df.withColumns({"source_year": col("year"), "year": next_year})


@dataclass(frozen=True)
class YearSplit:
    """Labelled rows marked ``train`` or ``test`` in ``split``, with the years and row count of each set."""

    rows: DataFrame
    train_years: tuple[int, ...]
    test_year: int
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("year") < self.test_year)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("year") == self.test_year)


def split_by_year(
    df: DataFrame,
    target: str = TARGET,
    test_year: int | None = None,
    log_target: bool = True,
) -> YearSplit:
    """Split into a test set for ``test_year`` (default: the latest year) and a training set of earlier years.

    The first year is dropped as a warm-up period for the lags, as are years after the test year and rows
    with a null, non-finite or negative target. Adds ``split`` and a ``label`` on the model's scale.
    """
    require_columns(df, ["year", target], "feature table")
    target_col = column_named(target)
    has_valid_label = is_finite(target_col) & (target_col >= 0)
    dated_df = df.filter(col("year").isNotNull())
    rows_per_year = dict(
        dated_df.groupBy("year").agg(count_if(has_valid_label)).collect()
    )
    years = sorted(rows_per_year)
    if test_year is None:
        test_year = max(years, default=None)
    train_years = tuple(
        year for year in years[1:] if year < test_year and rows_per_year[year]
    )
    if not train_years:
        raise NotEnoughHistoryError(
            f"No labelled row lies after the warm-up year and before the test year {test_year}; found years {years}"
        )

    split_df = df.filter(
        has_valid_label & col("year").between(train_years[0], test_year)
    ).withColumns(
        {
            "split": when(col("year") == test_year, "test").otherwise("train"),
            "label": to_label(target_col, log_target),
        }
    )
    train_rows = sum(rows_per_year[year] for year in train_years)
    test_rows = rows_per_year.get(test_year, 0)
    logger.info(
        "Training years %s: %d rows. Test year %d: %d rows",
        train_years,
        train_rows,
        test_year,
        test_rows,
    )
    return YearSplit(split_df, train_years, test_year, train_rows, test_rows)
