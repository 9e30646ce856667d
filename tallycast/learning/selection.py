"""Rank features by the averaged importance of two differently randomised forests.

The bagged forest samples rows: every tree gets a bootstrap sample and may split on any feature.
The randomised forest samples features: every tree gets all rows, and each node chooses among a
random third of the features. That gives credit to features that would always lose to a slightly
stronger correlated feature in the bagged forest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallycast.concurrency import map_concurrently
from tallycast.functions.columns import column_named
from tallycast.learning.examples import (
    FEATURES_COLUMN,
    LABEL_COLUMN,
    PANEL_KEY,
    BinnedDataset,
    prepared_examples,
)
from tallycast.learning.model import normalize_to_unit_sum, argsort_by_importance
from tallycast.schemas import create_small_df
from tallycast.settings import (
    SELECTED_FEATURE_COUNT,
    DEFAULT_FOREST_SETTINGS,
    TARGET,
    ForestSettings,
)
from tallycast.workspace import materialize

_BAGGED_FOREST_PARAMS = {"bootstrap": True, "featureSubsetStrategy": "all"}
_RANDOMISED_FOREST_PARAMS = {"bootstrap": False, "featureSubsetStrategy": "onethird"}
_NUM_SUBFORESTS = 4
_SHUFFLE_COLUMN = "_shuffled"
# Oversubscribe slightly to keep the cores busy while a subforest waits for the last task of its pass.
_TASKS_PER_CORE = 1.5
# Checkpointing the node ID cache is expensive, and needed only to truncate its lineage.
_PASSES_PER_CHECKPOINT = 32

_RANKING_SCHEMA = (
    "feature string, rf_importance double, et_importance double, avg_importance double, "
    "feature_rank int, selected boolean"
)


@dataclass(frozen=True)
class FeatureSelection:
    """The selected ``features``, most important first, and a ``ranking`` DataFrame of all candidates.

    In ``ranking``, ``rf_importance`` comes from the bagged forest and ``et_importance`` from the randomised forest.
    """

    features: tuple[str, ...]
    ranking: DataFrame


def select_features(
    rows: DataFrame,
    candidates: Sequence[str],
    count: int = SELECTED_FEATURE_COUNT,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    *,
    target: str = TARGET,
    row_key: Sequence[str] = PANEL_KEY,
) -> FeatureSelection:
    """Fit both forests to the untransformed ``target`` on all ``rows`` and select the top ``count`` candidates."""
    if count < 1:
        raise ValueError(f"At least one feature must be selected, not {count}")
    spark = rows.sparkSession
    label = column_named(target).cast("double")
    # Subforests train concurrently, so they keep the cores busy even if a small input gives each only one task.
    with prepared_examples(
        rows, candidates, label, row_key, settings, min_partitions=1
    ) as dataset:
        binned = replace(
            dataset,
            rows=materialize(
                dataset.rows.withColumn(
                    FEATURES_COLUMN, array_to_vector(FEATURES_COLUMN)
                )
            ),
        )
    # Sort only where it cannot change the result: bootstrap sampling depends on row order, as do non-integer sums.
    is_integer_target = isinstance(
        rows.select(column_named(target)).schema[0].dataType, IntegralType
    )
    forests = [
        (binned, _BAGGED_FOREST_PARAMS),
        (_by_label(binned) if is_integer_target else binned, _RANDOMISED_FOREST_PARAMS),
    ]
    rf_importances, et_importances = _forest_importances(forests, settings)
    avg_importances = [
        (rf + et) / 2 for rf, et in zip(rf_importances, et_importances, strict=True)
    ]
    order = argsort_by_importance(candidates, avg_importances)
    ranking = [
        (
            candidates[index],
            rf_importances[index],
            et_importances[index],
            avg_importances[index],
            rank,
            rank <= count,
        )
        for rank, index in enumerate(order, start=1)
    ]
    return FeatureSelection(
        tuple(candidates[index] for index in order[:count]),
        create_small_df(spark, ranking, _RANKING_SCHEMA),
    )


def _by_label(dataset: BinnedDataset) -> BinnedDataset:
    """Sort each partition by label, so adjacent rows reach the same tree nodes and those stay in the CPU cache."""
    return replace(dataset, rows=dataset.rows.sortWithinPartitions(LABEL_COLUMN))


def _forest_importances(
    forests: Sequence[tuple[BinnedDataset, dict]], settings: ForestSettings
) -> list[list[float]]:
    """Return the feature importances, averaged over trees, for each (dataset, parameters) pair in ``forests``.

    Each forest is trained as several subforests, all on the full dataset but with different feature orders: many
    features isolate a high-volume location equally well, and MLlib would always break the tie in favour of the
    first. Each subforest caches its own copy of the data, so concurrency is capped at what keeps the cores busy.
    """
    num_subforests = min(_NUM_SUBFORESTS, settings.trees)
    dataset, _ = forests[0]
    spark = dataset.rows.sparkSession
    max_concurrency = math.ceil(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / dataset.partitions
    )
    subforests = [
        (*forest, index) for forest in forests for index in range(num_subforests)
    ]
    sums = map_concurrently(
        spark,
        lambda args: _subforest_importances(*args, num_subforests, settings),
        subforests,
        max_concurrency,
    )
    return [
        normalize_to_unit_sum(sum(sums[start : start + num_subforests]))
        for start in range(0, len(sums), num_subforests)
    ]


def _subforest_importances(
    dataset: BinnedDataset,
    kind: dict,
    index: int,
    num_subforests: int,
    settings: ForestSettings,
) -> np.ndarray:
    """Train one subforest and return its feature importances, summed over its trees."""
    num_trees = len(range(index, settings.trees, num_subforests))
    seed = settings.seed + index
    feature_order = np.random.default_rng(seed).permutation(len(dataset.bins.edges))
    permuted_df = VectorSlicer(
        inputCol=FEATURES_COLUMN,
        outputCol=_SHUFFLE_COLUMN,
        indices=feature_order.tolist(),
    ).transform(dataset.rows)
    forest = RandomForestRegressor(
        featuresCol=_SHUFFLE_COLUMN,
        labelCol=LABEL_COLUMN,
        numTrees=num_trees,
        maxDepth=settings.max_depth,
        maxBins=dataset.max_bins,
        maxMemoryInMB=settings.histogram_mb,
        # Avoid traversing every tree from the root for every row on every pass.
        cacheNodeIds=True,
        checkpointInterval=_PASSES_PER_CHECKPOINT,
        seed=seed,
        **kind,
    )
    return (
        num_trees
        * forest.fit(permuted_df).featureImportances.toArray()[
            np.argsort(feature_order)
        ]
    )
