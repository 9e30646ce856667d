"""Feature binning that preserves resolution in long-tailed distributions.

MLlib only splits between equal-frequency bins. For skewed count data, this puts the few high-volume
locations in the same top bin as ordinary ones for every useful feature, and the problem grows with
the number of locations. A model then predicts the same value for all of them, and a random forest
separates them by spurious features such as their peak month. This module uses quantile bins for the
bulk of the distribution and geometrically widening bins for the tails, so every order of magnitude
gets its own bins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, percentile_approx, posexplode

_QUANTILE_ACCURACY = 2000


@dataclass(frozen=True)
class Bins:
    """Inclusive upper bin edges for each feature, in feature order. The last bin is unbounded and has no edge."""

    edges: list[list[float]]

    @classmethod
    def of(cls, df: DataFrame, column: str, bulk_bins: int, tail_growth: float) -> Bins:
        """Compute bins for the array ``column`` in a single pass over ``df``. All values must be finite."""
        exploded_df = df.select(posexplode(column).alias("index", "value"))
        probabilities = expr(
            f"array({', '.join(f'{step}D / {bulk_bins}' for step in range(bulk_bins + 1))})"
        )
        quantiles_df = exploded_df.groupBy("index").agg(
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY)
        )
        return cls(
            [
                compute_bin_edges(quantiles, tail_growth)
                for _, quantiles in sorted(quantiles_df.collect())
            ]
        )

    def number(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each value in the array ``column`` with its bin index."""
        input_cols, output_cols = (
            [f"{column}_{role}_{index}" for index in range(len(self.edges))]
            for role in ("in", "out")
        )
        splits = [
            [-np.inf, *np.unique(np.nextafter([*edges, np.inf], np.inf)).tolist()]
            for edges in self.edges
        ]
        wide_df = df.selectExpr(
            "*",
            *(f"{column}[{index}] AS {name}" for index, name in enumerate(input_cols)),
        )
        binned_df = Bucketizer(
            splitsArray=splits, inputCols=input_cols, outputCols=output_cols
        ).transform(wide_df)
        return binned_df.withColumn(column, array(*output_cols)).drop(
            *input_cols, *output_cols
        )


def compute_bin_edges(
    quantiles: Sequence[float], tail_growth: float = 1.5
) -> list[float]:
    """Compute inclusive upper bin edges from evenly spaced quantiles that run from the minimum to the maximum."""
    min_value, *inner_quantiles, max_value = quantiles
    bulk_edges = sorted(set(inner_quantiles))
    widths = np.diff(bulk_edges).tolist() or [
        max_value / len(quantiles) - min_value / len(quantiles)
    ]
    lower_tail_edges = [
        -edge
        for edge in _geometric_edges(-bulk_edges[0], -min_value, widths[0], tail_growth)
    ]
    return [
        *reversed(lower_tail_edges),
        *bulk_edges,
        *_geometric_edges(bulk_edges[-1], max_value, widths[-1], tail_growth),
    ]


def _geometric_edges(
    start: float, stop: float, width: float, growth: float
) -> Iterator[float]:
    width = min(width, stop / 2 - start / 2)
    edge = start + width
    while start < edge <= stop:
        yield edge
        width *= growth
        edge += width
