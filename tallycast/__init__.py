"""Yearly event-count forecasts on Spark.

The exports cover the main workflow: read and clean a log, build the panel and its features, select
features, train, evaluate and forecast. Prebuilt jobs are in ``tallycast.plans``.
"""

from tallycast.errors import (
    MissingColumnsError,
    ModelNotFoundError,
    NotEnoughHistoryError,
)
from tallycast.learning.forecasting import FeatureTable
from tallycast.learning.model import CountModel, fit_count_model
from tallycast.learning.selection import select_features
from tallycast.operators.cleaning import clean_incidents
from tallycast.operators.features import feature_panel, future_panel
from tallycast.operators.matrix import split_by_year
from tallycast.operators.panel import Panel
from tallycast.session import build_session
from tallycast.settings import BoostingSettings, FlagRule, ForestSettings, LogLayout
from tallycast.sources.logs import read_log

__all__ = [
    "BoostingSettings",
    "CountModel",
    "FeatureTable",
    "FlagRule",
    "ForestSettings",
    "LogLayout",
    "MissingColumnsError",
    "ModelNotFoundError",
    "NotEnoughHistoryError",
    "Panel",
    "build_session",
    "clean_incidents",
    "feature_panel",
    "fit_count_model",
    "future_panel",
    "read_log",
    "select_features",
    "split_by_year",
]
