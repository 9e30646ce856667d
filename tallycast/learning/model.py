"""Training, scoring, feature importances and persistence for the count model."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.errors import ModelNotFoundError
from tallycast.functions.columns import column_named
from tallycast.functions.numbers import to_count, to_label
from tallycast.learning.binning import Bins
from tallycast.learning.boosting import (
    BoostedTrees,
    ModelSpec,
    fit_boosted_trees,
    fit_boosted_ensembles,
)
from tallycast.learning.examples import PANEL_KEY, assemble_features
from tallycast.schemas import create_small_df
from tallycast.settings import DEFAULT_BOOSTING_SETTINGS, TARGET, BoostingSettings
from tallycast.sources import files

logger = logging.getLogger(__name__)

_TREES_FOLDER = "trees"
_BINS_FILE = f"{_TREES_FOLDER}/bin_edges.json"
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class CountModel:
    """Boosted trees with the metadata needed for scoring: ordered feature names, target column and target transform."""

    trees: BoostedTrees
    features: tuple[str, ...]
    target: str
    log_target: bool
    train_rows: int

    @property
    def id(self) -> str:
        """An identifier that is unique to each fit and preserved across save and load."""
        return self.trees.ensemble.uid

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the raw prediction on the training label scale, and ``predicted_count``.

        Features are matched by name. Missing features trigger a warning and, like non-finite values, are treated as 0.
        """
        scored_df = self.trees.with_output(
            df, assemble_features(df, self.features), "score"
        )
        return scored_df.withColumn(
            "predicted_count", to_count(col("score"), self.log_target)
        )

    def staged_errors(self, df: DataFrame) -> list[float]:
        """Compute the mean squared error on the labelled ``df`` after each tree, on the training label scale."""
        label = to_label(column_named(self.target), self.log_target)
        return self.trees.staged_errors(df, assemble_features(df, self.features), label)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their share of the total reduction in squared error. All are 0 if no tree has a split."""
        importances = normalize_to_unit_sum(self.trees.gains())
        rows = [
            (self.features[index], importances[index], rank)
            for rank, index in enumerate(
                argsort_by_importance(self.features, importances), start=1
            )
        ]
        return create_small_df(
            spark, rows, "feature string, importance double, feature_rank int"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        self.trees.ensemble.write().overwrite().save(
            files.claim_output_path(spark, model_dir, _TREES_FOLDER)
        )
        files.write_text(
            spark, f"{model_dir}/{_BINS_FILE}", json.dumps(self.trees.bins.edges)
        )
        metadata = {
            "trees_id": self.id,
            "features": self.features,
            "target": self.target,
            "log_target": self.log_target,
            "train_rows": self.train_rows,
        }
        files.write_text(
            spark, f"{model_dir}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CountModel:
        """Load a model from ``model_dir``. Raise ``ModelNotFoundError`` if it is missing or incomplete."""
        if not cls.is_saved(spark, model_dir):
            raise ModelNotFoundError(f"{model_dir} holds no saved model")
        metadata = json.loads(files.read_text(spark, f"{model_dir}/{_METADATA_FILE}"))
        ensemble = GBTRegressionModel.load(f"{model_dir}/{_TREES_FOLDER}")
        if ensemble.uid != metadata["trees_id"]:
            raise ModelNotFoundError(
                f"{model_dir} holds parts of two models, as saving the second did not finish"
            )
        if not files.exists(spark, f"{model_dir}/{_BINS_FILE}"):
            raise ModelNotFoundError(
                f"The model in {model_dir} was saved without feature bins; train it again"
            )
        if "stale" in metadata:
            logger.warning("The model in %s is stale: %s", model_dir, metadata["stale"])
        trees = BoostedTrees(
            ensemble,
            Bins(json.loads(files.read_text(spark, f"{model_dir}/{_BINS_FILE}"))),
        )
        return cls(
            trees,
            tuple(metadata["features"]),
            metadata["target"],
            metadata["log_target"],
            metadata["train_rows"],
        )

    @classmethod
    def mark_stale(cls, spark: SparkSession, model_dir: str, reason: str) -> None:
        """Mark the model in ``model_dir``, if any, as stale so that loading it logs a warning."""
        if cls.is_saved(spark, model_dir):
            path = f"{model_dir}/{_METADATA_FILE}"
            metadata = json.loads(files.read_text(spark, path)) | {"stale": reason}
            files.write_text(spark, path, json.dumps(metadata, indent=2))

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains both the trees and the metadata file."""
        return all(
            files.exists(spark, f"{model_dir}/{artifact}")
            for artifact in (_TREES_FOLDER, _METADATA_FILE)
        )


def fit_count_model(
    train_df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    *,
    target: str = TARGET,
    log_target: bool = True,
    row_key: Sequence[str] = PANEL_KEY,
) -> CountModel:
    """Fit boosted trees on ``train_df`` to predict ``target``, or ``ln(1 + target)`` if ``log_target`` is set."""
    trees, train_rows = fit_boosted_trees(
        train_df,
        features,
        to_label(column_named(target), log_target),
        row_key,
        settings,
    )
    return CountModel(trees, tuple(features), target, log_target, train_rows)


def fit_count_models(
    train_df: DataFrame,
    specs: Sequence[ModelSpec],
    *,
    target: str = TARGET,
    log_target: bool = True,
    row_key: Sequence[str] = PANEL_KEY,
) -> list[CountModel]:
    """Fit one model per spec, equivalent to ``fit_count_model`` but sharing the preparation of ``train_df``."""
    fit_results = fit_boosted_ensembles(
        train_df, specs, to_label(column_named(target), log_target), row_key
    )
    return [
        CountModel(trees, tuple(spec.features), target, log_target, train_rows)
        for spec, (trees, train_rows) in zip(specs, fit_results, strict=True)
    ]


def normalize_to_unit_sum(values: np.ndarray) -> list[float]:
    """Scale ``values`` to sum to 1, or return zeros if they are all 0."""
    return (values / (values.sum() or 1.0)).tolist()


def argsort_by_importance(
    features: Sequence[str], importances: Sequence[float]
) -> list[int]:
    """Return the indices of ``features`` sorted by descending importance, breaking ties by name."""
    return sorted(
        range(len(features)), key=lambda index: (-importances[index], features[index])
    )
