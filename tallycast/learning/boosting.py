"""Standard gradient boosting (Friedman, 2001 and 2002) implemented on top of MLlib's ``GBTRegressor``.

The standard algorithm initializes predictions to the label mean and shrinks every tree by the
learning rate. This module corrects for two ways in which MLlib differs.

First, MLlib fits each tree to twice the residual, so the step size is halved.

Second, MLlib gives the first tree full weight. At a low learning rate, later trees never smooth out
that tree's coarse steps, which roughly triples the holdout squared error. As a workaround, a few
hundred synthetic rows with negligible weight and extreme labels are added to the training set. The
first tree uses each of its levels to split off one group of them, based on a marker feature that is
0 for real rows. All real rows therefore land in a single leaf that predicts their mean. The first
tree fits the synthetic rows exactly, so they leave no residual for later trees. Every fit validates
that the first tree is constant on real rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, array_repeat, col, floor, lit

from tallycast.concurrency import map_concurrently
from tallycast.learning.binning import Bins
from tallycast.learning.examples import (
    FEATURES_COLUMN,
    LABEL_COLUMN,
    BinnedDataset,
    preparation_key,
    prepared_examples,
)
from tallycast.settings import BoostingSettings
from tallycast.workspace import materialize

_WEIGHT_COLUMN = "_weight"
_OUTPUT_COLUMN = "_output"

# Growth factor of the label offset from one group of synthetic rows to the next.
_SYNTHETIC_LABEL_SPACING = 8.0
# A synthetic row has about a billionth of the total weight of the real rows. A power of two keeps weight sums exact.
_SYNTHETIC_WEIGHT_EXPONENT = -30


class ModelSpec(NamedTuple):
    """The features and hyperparameters for one of several models fitted on the same training data."""

    features: Sequence[str]
    settings: BoostingSettings


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and its bins. Hides the marker feature and the constant first tree from callers."""

    ensemble: GBTRegressionModel
    bins: Bins

    def with_output(
        self, df: DataFrame, feature_array: Column, output_col: str
    ) -> DataFrame:
        """Add the ensemble's prediction for ``feature_array`` as column ``output_col``."""
        scored_df = self.ensemble.transform(self._with_input(df, feature_array))
        return scored_df.withColumn(output_col, col(_OUTPUT_COLUMN)).drop(
            FEATURES_COLUMN, _OUTPUT_COLUMN
        )

    def staged_errors(
        self, df: DataFrame, feature_array: Column, label: Column
    ) -> list[float]:
        """Compute the mean squared error against ``label`` after each boosting iteration, in a single pass."""
        eval_df = self._with_input(df, feature_array).select(
            FEATURES_COLUMN, label.alias(LABEL_COLUMN), lit(1.0).alias(_WEIGHT_COLUMN)
        )
        return list(self.ensemble.evaluateEachIteration(eval_df, "squared"))[1:]

    def gains(self) -> np.ndarray:
        """Return each feature's gain, proportional to the reduction in squared error from its splits."""
        return self.ensemble.featureImportances.toArray()[1:]

    def _with_input(self, df: DataFrame, feature_array: Column) -> DataFrame:
        binned_df = self.bins.number(
            df.withColumn(FEATURES_COLUMN, feature_array), FEATURES_COLUMN
        )
        return binned_df.withColumn(
            FEATURES_COLUMN, _to_vector_with_marker(col(FEATURES_COLUMN))
        )


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    row_key: Sequence[str],
    settings: BoostingSettings,
) -> tuple[BoostedTrees, int]:
    """Fit squared-error boosted trees on the labelled rows of ``train_df``. Return the model and the row count."""
    with prepared_examples(train_df, features, label, row_key, settings) as dataset:
        training_set = _materialize_with_synthetic_rows(dataset, settings)
    return _fit(training_set, settings)


def fit_boosted_ensembles(
    train_df: DataFrame,
    specs: Sequence[ModelSpec],
    label: Column,
    row_key: Sequence[str],
) -> list[tuple[BoostedTrees, int]]:
    """Fit one ensemble per spec concurrently, equivalent to calling ``fit_boosted_trees`` for each.

    Each feature is binned independently of the others, so specs with the same ``preparation_key`` share
    a single row count, shuffle and quantile sketch.
    """
    spark = train_df.sparkSession
    indices_by_key = {}
    training_sets = {}
    for index, spec in enumerate(specs):
        indices_by_key.setdefault(preparation_key(spec.settings), []).append(index)
    for indices in indices_by_key.values():
        group_datasets = _materialize_training_sets(
            train_df, [specs[index] for index in indices], label, row_key
        )
        training_sets.update(zip(indices, group_datasets, strict=True))
    return map_concurrently(
        spark,
        lambda index: _fit(training_sets[index], specs[index].settings),
        range(len(specs)),
    )


def _materialize_training_sets(
    train_df: DataFrame,
    specs: Sequence[ModelSpec],
    label: Column,
    row_key: Sequence[str],
) -> list[BinnedDataset]:
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    with prepared_examples(
        train_df, features, label, row_key, specs[0].settings
    ) as dataset:

        def materialize_for_spec(spec: ModelSpec) -> BinnedDataset:
            spec_dataset = dataset.narrowed(
                [features.index(name) for name in spec.features]
            )
            return _materialize_with_synthetic_rows(spec_dataset, spec.settings)

        return map_concurrently(train_df.sparkSession, materialize_for_spec, specs)


def _materialize_with_synthetic_rows(
    dataset: BinnedDataset, settings: BoostingSettings
) -> BinnedDataset:
    # Make the marker categorical so it needs no thresholds. MLlib picks those from a sample that may have no synthetic rows.
    marker_attr = {"idx": 0, "num_vals": settings.max_depth + 1}
    metadata = {
        "ml_attr": {
            "num_attrs": len(dataset.bins.edges) + 1,
            "attrs": {"nominal": [marker_attr]},
        }
    }
    real_df = dataset.rows.select(
        _to_vector_with_marker(col(FEATURES_COLUMN)).alias(FEATURES_COLUMN),
        LABEL_COLUMN,
        lit(1.0).alias(_WEIGHT_COLUMN),
    )
    # Truncate the lineage, which would otherwise be sent to every task on every pass.
    train_df = materialize(
        real_df.unionByName(_build_synthetic_rows(dataset, settings)).withMetadata(
            FEATURES_COLUMN, metadata
        )
    )
    return replace(dataset, rows=train_df)


def _fit(
    dataset: BinnedDataset, settings: BoostingSettings
) -> tuple[BoostedTrees, int]:
    estimator = GBTRegressor(
        featuresCol=FEATURES_COLUMN,
        labelCol=LABEL_COLUMN,
        weightCol=_WEIGHT_COLUMN,
        predictionCol=_OUTPUT_COLUMN,
        lossType="squared",
        maxIter=settings.trees + 1,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.subsample,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=max(dataset.max_bins, settings.max_depth + 1),
        seed=settings.seed,
    )
    ensemble = estimator.fit(dataset.rows)
    _require_constant_first_tree(ensemble)
    return BoostedTrees(ensemble, dataset.bins), dataset.count


def _require_constant_first_tree(ensemble: GBTRegressionModel) -> None:
    # Use the Java object directly: the public ``trees`` property wraps every tree, which takes seconds.
    _, *importances = ensemble._java_obj.trees()[0].featureImportances().toArray()
    if any(importances):
        raise RuntimeError(
            "The first tree split real rows, so the ensemble does not start from their mean"
        )


def _to_vector_with_marker(
    feature_array: Column, marker: Column | float = 0.0
) -> Column:
    return array_to_vector(array_prepend(feature_array, marker))


def _build_synthetic_rows(
    dataset: BinnedDataset, settings: BoostingSettings
) -> DataFrame:
    """Build one group of synthetic rows per level of the first tree, plus group 0.

    Group 0 shares a leaf with the real rows, so that leaf is large enough however few they are. Each group
    meets the minimum leaf size after subsampling. Splitting off even the nearest group reduces the squared
    error by more than the total squared error of the real rows.
    """
    rows_per_group = math.ceil((2 * settings.min_leaf_rows + 48) / settings.subsample)
    weight = 2.0 ** (dataset.count.bit_length() + _SYNTHETIC_WEIGHT_EXPONENT)
    label_scale = math.sqrt(dataset.count * (dataset.label_variance + 1) / weight)
    group_id = floor(col("id") / rows_per_group).cast("double")
    return dataset.rows.sparkSession.range(
        0, (settings.max_depth + 1) * rows_per_group, numPartitions=1
    ).select(
        _to_vector_with_marker(
            array_repeat(lit(0.0), len(dataset.bins.edges)), group_id
        ).alias(FEATURES_COLUMN),
        (
            dataset.label_mean
            + label_scale * (F.pow(_SYNTHETIC_LABEL_SPACING, group_id) - 1)
        ).alias(LABEL_COLUMN),
        lit(weight).alias(_WEIGHT_COLUMN),
    )
