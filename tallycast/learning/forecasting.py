"""Fit models on panel data and generate forecasts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallycast.concurrency import map_concurrently
from tallycast.learning.model import CountModel, fit_count_model
from tallycast.learning.selection import FeatureSelection, select_features
from tallycast.operators.catalogue import ALL_FEATURES, default_features
from tallycast.operators.features import feature_panel, build_next_year_rows
from tallycast.operators.matrix import YearSplit, split_by_year
from tallycast.operators.panel import Panel
from tallycast.operators.point_in_time import PRIOR_FEATURES, prior_feature_panel
from tallycast.settings import (
    SELECTED_FEATURE_COUNT,
    DEFAULT_BOOSTING_SETTINGS,
    DEFAULT_FOREST_SETTINGS,
    TARGET,
    BoostingSettings,
    ForestSettings,
)
from tallycast.workspace import materialize, materialize_as_parquet

logger = logging.getLogger(__name__)


class Scorer(Protocol):
    """A model that adds a ``predicted_count`` column, such as a ``CountModel`` or a fitted MLlib transformer."""

    def transform(self, df: DataFrame, /) -> DataFrame: ...


@dataclass(frozen=True)
class DeferredScorer:
    """A proxy for a ``model`` that is still training. Blocks on the result only when ``transform`` is called."""

    model: Future[Scorer]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.result().transform(df)


@dataclass(frozen=True)
class FeatureTable:
    """A panel with its 66 features materialized once for reuse in training and scoring."""

    panel: Panel
    rows: DataFrame

    @classmethod
    def of(cls, panel: Panel) -> FeatureTable:
        """Materialize the features of ``panel`` as Parquet in the shared directory, for column and partition pruning."""
        return cls(
            panel,
            materialize_as_parquet(
                feature_panel(panel), "features", partition_by=["year"]
            ),
        )

    @cached_property
    def split(self) -> YearSplit:
        """The train/holdout split, which drops the first year, holds out the latest and trains on the rest."""
        require_training_years(self.panel)
        return split_by_year(self.rows)

    def select(
        self,
        num_features: int = SELECTED_FEATURE_COUNT,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
        *,
        candidates: Sequence[str] = ALL_FEATURES,
        target: str = TARGET,
        train_only: bool = False,
    ) -> FeatureSelection:
        """Select the ``candidates`` that best predict ``target``, excluding the target itself.

        The first year is always excluded. If ``train_only`` is set, the latest year is excluded too.
        """
        candidates = [name for name in candidates if name != target]
        self.panel.require_years(2, "a warm-up year and one to rank features on")
        df = (
            self.split.train
            if train_only
            else self.rows.filter(col("year") > self.panel.first_year)
        )
        return select_features(
            df,
            candidates,
            num_features,
            settings,
            target=target,
            row_key=self.panel.key,
        )

    def fit(
        self,
        features: Sequence[str] | None = None,
        settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
        *,
        target: str = TARGET,
        log_target: bool = True,
    ) -> CountModel:
        """Fit a model on the training years, using the default features if none are given."""
        features = default_features(self.rows.columns) if features is None else features
        return fit_count_model(
            self.split.train,
            features,
            settings,
            target=target,
            log_target=log_target,
            row_key=self.panel.key,
        )

    def forecast(self, model: Scorer, prediction_year: int | None = None) -> DataFrame:
        """Return next year's ``predicted_count`` for each entity, along with its ``last_count``.

        The forecast is always one step ahead; ``prediction_year`` only changes the year shown in the output.
        """
        next_year_df = build_next_year_rows(
            self._latest, self._label(prediction_year), self.panel.entity
        )
        last_count = col("incident_count_lag1").alias("last_count")
        return model.transform(next_year_df).select(
            *self.panel.key, last_count, "predicted_count"
        )

    def forecast_with_holdout(
        self, model: CountModel, prediction_year: int | None = None
    ) -> DataFrame:
        """Return next year's forecast along with the actual and predicted counts for the holdout year."""
        holdout_cols = {
            "holdout_actual": col(model.target),
            "holdout_predicted": col("predicted_count"),
        }
        scored_df = model.transform(self._latest).withColumns(holdout_cols)
        next_year_df = build_next_year_rows(
            scored_df,
            self._label(prediction_year),
            self.panel.entity,
            keep=list(holdout_cols),
        )
        return model.transform(next_year_df).select(
            *self.panel.key, *holdout_cols, "predicted_count"
        )

    def holdout_counts(self, **models: Scorer) -> DataFrame:
        """Return each entity's actual count in the latest year, with one prediction column per named model."""
        df = self._latest
        for name, model in models.items():
            df = model.transform(df).withColumnRenamed("predicted_count", name)
        return df.select(*self.panel.key, TARGET, *models)

    def _label(self, prediction_year: int | None) -> int:
        year = self.panel.next_year if prediction_year is None else prediction_year
        if year != self.panel.next_year:
            logger.warning(
                "The forecast is for %d and is only labelled %d",
                self.panel.next_year,
                year,
            )
        return year

    @property
    def _latest(self) -> DataFrame:
        return self.rows.filter(col("year") == self.panel.latest_year)


def require_training_years(panel: Panel) -> None:
    """Raise ``NotEnoughHistoryError`` if ``panel`` has too few years to both train and evaluate a model."""
    panel.require_years(3, "a warm-up year, one to train on and one to hold out")


def forecast_targets(
    table: FeatureTable,
    targets: Sequence[str],
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Fit one model per target and union their ``forecast_with_holdout`` results, identified by a ``target`` column."""
    models = map_concurrently(
        table.split.rows.sparkSession,
        lambda target: table.fit(settings=settings, target=target),
        targets,
    )
    return reduce(
        DataFrame.unionByName,
        (
            table.forecast_with_holdout(model).select(
                lit(model.target).alias("target"), "*"
            )
            for model in models
        ),
    )


def fit_point_in_time_model(
    panel: Panel, settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS
) -> CountModel:
    """Fit on point-in-time features for all years but the first. There is no leakage, so no year is held out."""
    panel.require_years(2, "a warm-up year and one to train on")
    train_df = prior_feature_panel(panel).filter(
        col("year").between(panel.first_year + 1, panel.latest_year)
    )
    return fit_count_model(train_df, PRIOR_FEATURES, settings, row_key=panel.key)


def forecast_ahead(panel: Panel, model: Scorer, horizon: int = 1) -> DataFrame:
    """Forecast ``horizon`` years recursively from point-in-time features, feeding predictions back in as history."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")
    forecast_dfs = []
    for step in range(1, horizon + 1):
        next_year_df = (
            prior_feature_panel(panel)
            .filter(col("year") == panel.next_year)
            .drop(TARGET)
        )
        scored_df = materialize(
            model.transform(next_year_df).withColumn("horizon", lit(step))
        )
        forecast_dfs.append(scored_df)
        panel = panel.extended(
            scored_df.select(*panel.key, col("predicted_count").alias(TARGET))
        )
    return reduce(DataFrame.unionByName, forecast_dfs)
