"""Training data preparation: bin and partition labelled rows for the hundreds of passes a tree ensemble makes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, transform, var_pop

from tallycast.errors import NotEnoughHistoryError, require_columns
from tallycast.functions.columns import column_named
from tallycast.functions.numbers import finite_or_zero, is_finite
from tallycast.learning.binning import Bins
from tallycast.operators.matrix import find_missing_features
from tallycast.settings import LOCATION, BoostingSettings, ForestSettings
from tallycast.workspace import cached

FEATURES_COLUMN = "_features"
LABEL_COLUMN = "_label"
PANEL_KEY = (LOCATION, "year")

# Scheduling a task costs about as much as scanning this many rows.
_TASK_COST_IN_ROWS = 5_000
# Cost of shuffling one tree node's histogram, in rows scanned. Every task pays this for every node.
_NODE_COST_IN_ROWS = 20
# About half a gigabyte in MLlib's cache.
_MAX_VALUES_PER_TASK = 100_000_000
_ROW_OVERHEAD_IN_VALUES = 20
# The largest value whose square fits in MLlib's 32-bit integers.
_MAX_BINS_LIMIT = 46_340


def assemble_features(rows: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the named ``features`` into an array column, filling missing or non-finite values with 0."""
    missing_features = find_missing_features(rows, features)
    feature_array = array(
        *(
            lit(0.0) if name in missing_features else column_named(name).cast("double")
            for name in features
        )
    )
    return transform(feature_array, finite_or_zero)


@dataclass(frozen=True)
class BinnedDataset:
    """Training rows with an array of bin indices in ``FEATURES_COLUMN`` and the label in ``LABEL_COLUMN``."""

    rows: DataFrame
    bins: Bins
    count: int
    partitions: int
    label_mean: float
    label_variance: float

    @property
    def max_bins(self) -> int:
        """The ``maxBins`` value at which MLlib preserves every bin.

        MLlib finds split candidates in a sample of ``maxBins`` squared rows, and a smaller sample could miss
        rare values. Unused bins add no cost.
        """
        return min(max(self.count, 2), _MAX_BINS_LIMIT)

    def narrowed(self, indices: Sequence[int]) -> BinnedDataset:
        """Return a copy with only the features at ``indices``, in that order."""
        _require_features(indices)
        selected_features = expr(
            f"array({', '.join(f'{FEATURES_COLUMN}[{index}]' for index in indices)})"
        )
        bins = Bins([self.bins.edges[index] for index in indices])
        return replace(
            self,
            rows=self.rows.withColumn(FEATURES_COLUMN, selected_features),
            bins=bins,
        )


def preparation_key(settings: BoostingSettings | ForestSettings) -> tuple:
    """Return a key shared by all settings for which ``prepared_examples`` bins and partitions rows identically."""
    return settings.bulk_bins, settings.tail_growth, _task_cost(settings)


@contextmanager
def prepared_examples(
    rows: DataFrame,
    features: Sequence[str],
    label: Column,
    row_key: Sequence[str],
    settings: BoostingSettings | ForestSettings,
    min_partitions: int = 2,
) -> Iterator[BinnedDataset]:
    """Yield the labelled ``rows`` as a binned dataset, cached while the caller materializes it in its own format.

    MLlib samples rows by position, so the data is partitioned and sorted by the unique ``row_key``.
    A given seed then selects the same rows regardless of input partitioning or task retries.
    Each pass costs rows / tasks plus a per-task overhead, so the partition count scales with the square
    root of the row count. Deep trees have more nodes and a higher overhead, so they get fewer partitions.
    """
    _require_features(features)
    require_columns(rows, [*row_key, *features], "training table")
    labelled_df = rows.filter(is_finite(label))
    row_count, mean, variance = labelled_df.agg(
        F.count("*"), avg(label), var_pop(label)
    ).first()
    if row_count == 0:
        raise NotEnoughHistoryError("There is no labelled row to fit on")
    num_values = row_count * (len(features) + _ROW_OVERHEAD_IN_VALUES)
    num_partitions = math.ceil(
        max(
            math.sqrt(row_count / _task_cost(settings)),
            num_values / _MAX_VALUES_PER_TASK,
            min_partitions,
        )
    )
    partitioned_df = labelled_df.repartition(
        num_partitions, *row_key
    ).sortWithinPartitions(*row_key)
    with cached(
        partitioned_df.select(
            assemble_features(rows, features).alias(FEATURES_COLUMN),
            label.alias(LABEL_COLUMN),
        )
    ) as unbinned_df:
        bins = Bins.of(
            unbinned_df, FEATURES_COLUMN, settings.bulk_bins, settings.tail_growth
        )
        yield BinnedDataset(
            bins.number(unbinned_df, FEATURES_COLUMN),
            bins,
            row_count,
            num_partitions,
            mean,
            variance,
        )


def _task_cost(settings: BoostingSettings | ForestSettings) -> int:
    return max(_TASK_COST_IN_ROWS, _NODE_COST_IN_ROWS << settings.max_depth)


def _require_features(features: Sequence) -> None:
    if not features:
        raise ValueError("At least one feature is needed")
