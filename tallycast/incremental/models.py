"""Model registry that tracks the serving model and its promotion history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallycast.errors import ModelNotFoundError
from tallycast.incremental.tables import BatchTable
from tallycast.learning.model import CountModel
from tallycast.schemas import create_small_df

_DECISION_SCHEMA = (
    "serving_id string, promoted boolean, year int, incumbent_id string, incumbent_mae double, incumbent_rmse double, "
    "challenger_id string, challenger_mae double, challenger_rmse double"
)


class EvaluatedModel(NamedTuple):
    """A model and its error metrics on a holdout year."""

    model: CountModel
    mae: float
    rmse: float


class ModelRegistry:
    """Immutable saved ``models`` and a ``decisions`` table whose latest row identifies the serving model.

    A model is fully saved before a decision references it, and a decision takes effect only once fully written, so
    a failure at any point leaves a complete serving model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path
        self._decisions = BatchTable(spark, f"{path}/decisions")

    @property
    def has_model(self) -> bool:
        return self._decisions.last_batch >= 0

    def serving(self) -> CountModel:
        """Load the current serving model."""
        if not self.has_model:
            raise ModelNotFoundError(f"{self._folder} has no model in service")
        latest_decision = self._decisions.read(
            after=self._decisions.last_batch - 1
        ).first()
        return CountModel.load(
            self._spark, f"{self._folder}/models/{latest_decision.serving_id}"
        )

    def decisions(self) -> DataFrame:
        """Return the history of direct promotions and challenger evaluations, numbered by ``table_batch``."""
        return self._decisions.read()

    def install(self, model: CountModel) -> None:
        """Promote ``model`` to serving without comparing it to an incumbent."""
        self._save(model)
        self._record(model.id, True, *[None] * 7)

    def settle(
        self, year: int, incumbent: EvaluatedModel, challenger: EvaluatedModel
    ) -> bool:
        """Promote the challenger if its MAE is lower, record the decision, and return whether it was promoted."""
        promoted = challenger.mae < incumbent.mae
        if promoted:
            self._save(challenger.model)
        ids_and_metrics = [
            value
            for model, *metrics in (incumbent, challenger)
            for value in (model.id, *metrics)
        ]
        self._record(
            (challenger if promoted else incumbent).model.id,
            promoted,
            year,
            *ids_and_metrics,
        )
        return promoted

    def _save(self, model: CountModel) -> None:
        model_path = f"{self._folder}/models/{model.id}"
        if not CountModel.is_saved(self._spark, model_path):
            model.save(self._spark, model_path)

    def _record(self, *decision) -> None:
        self._decisions.append(
            create_small_df(self._spark, [decision], _DECISION_SCHEMA),
            self._decisions.last_batch + 1,
        )
