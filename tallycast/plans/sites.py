"""Jobs on the user-supplied feature table ``site_features``, which holds yearly records keyed by ``return_id``.

Candidate features are inferred from the table's numeric columns rather than hard-coded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallycast.learning.model import CountModel, fit_count_model
from tallycast.learning.selection import select_features
from tallycast.operators import matrix
from tallycast.operators.feature_checks import profile_feature_values
from tallycast.settings import (
    LOCATION,
    DEFAULT_BOOSTING_SETTINGS,
    DEFAULT_FOREST_SETTINGS,
    TARGET,
    BoostingSettings,
    ForestSettings,
)
from tallycast.sources.tables import read_table
from tallycast.workspace import resolve_output_folder

ROW_ID = "return_id"
TEST_YEAR = 2024

# Default model features for ``latest_site_rows``. Some may be missing from the input table.
SCORING_FEATURES = (
    "vehicle_km",
    "fleet_size",
    "route_count",
    "night_share",
    "driver_turnover",
)

_KEY_COLUMNS = (ROW_ID, LOCATION, "year")


def feature_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each candidate feature: counts of null and non-finite values (imputed as 0) and the range of the rest."""
    sites_df = _load_sites(spark, data_dir)
    return profile_feature_values(sites_df, _get_feature_columns(sites_df))


def selection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to feature selection: labelled rows after the warm-up year, with missing and non-finite features set to 0."""
    sites_df = _load_sites(spark, data_dir)
    return matrix.align_features(
        matrix.get_feature_selection_rows(sites_df),
        _get_feature_columns(sites_df),
        [*_KEY_COLUMNS, TARGET],
    )


def temporal_split(
    spark: SparkSession, data_dir: str, *, test_year: int | None = TEST_YEAR
) -> DataFrame:
    """Split into train and test rows by year, with a log-transformed label. ``test_year=None`` holds out the latest year."""
    sites_df = _load_sites(spark, data_dir)
    split = matrix.split_by_year(sites_df, test_year=test_year)
    return matrix.align_features(
        split.rows,
        _get_feature_columns(sites_df),
        [*_KEY_COLUMNS, "split", TARGET, "label"],
    )


def latest_site_rows(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = SCORING_FEATURES
) -> DataFrame:
    """Return the latest record for each site, aligned to a model's ``features`` and ready to score for next year."""
    latest_df = matrix.get_latest_rows(_load_sites(spark, data_dir), tie_break=[ROW_ID])
    return matrix.align_features(
        latest_df, features, [LOCATION, "year", ROW_ID, "source_year"]
    )


def select_site_features(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 4,
    target: str = TARGET,
    test_year: int | None = TEST_YEAR,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Rank the candidate features on the training years only, to avoid leakage from the test year."""
    sites_df = _load_sites(spark, data_dir)
    train_df = matrix.split_by_year(sites_df, target, test_year).train
    return select_features(
        train_df,
        _get_feature_columns(sites_df, target),
        count,
        forest,
        target=target,
        row_key=[ROW_ID],
    ).ranking


def train_site_model(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] | None = None,
    target: str = TARGET,
    test_year: int | None = TEST_YEAR,
    boosting: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a count model on ``features``, by default all candidates, and predict the test year."""
    model, split = _split_and_fit(
        _load_sites(spark, data_dir), features, target, test_year, boosting
    )
    model.save(spark, resolve_output_folder(spark, "train_site_model", model_dir))
    return model.transform(split.test).select(
        *_KEY_COLUMNS, target, "score", "predicted_count"
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    boosting: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every record with the model saved in ``model_dir``. This requires no labels or training.

    If ``model_dir`` is omitted, a model is trained and saved first, and ``score_before_save`` holds its
    in-memory scores to verify the save/load round trip. Otherwise that column is null.
    """
    sites_df = _load_sites(spark, data_dir)
    if model_dir is None:
        model_dir = resolve_output_folder(spark, "score_with_saved_model")
        trained_model, _ = _split_and_fit(sites_df, None, TARGET, TEST_YEAR, boosting)
        trained_model.save(spark, model_dir)
        sites_df = trained_model.transform(sites_df).withColumnRenamed(
            "score", "score_before_save"
        )
    else:
        sites_df = sites_df.withColumn("score_before_save", lit(None).cast("double"))
    scored_df = CountModel.load(spark, model_dir).transform(sites_df)
    return scored_df.select(
        *_KEY_COLUMNS, "score_before_save", "score", "predicted_count"
    )


def _load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_features")


def _get_feature_columns(sites_df: DataFrame, target: str = TARGET) -> list[str]:
    return matrix.get_candidate_features(sites_df, target, identifiers=[ROW_ID])


def _split_and_fit(
    sites_df: DataFrame,
    features: Sequence[str] | None,
    target: str,
    test_year: int | None,
    boosting: BoostingSettings,
) -> tuple[CountModel, matrix.YearSplit]:
    split = matrix.split_by_year(sites_df, target, test_year)
    features = _get_feature_columns(sites_df, target) if features is None else features
    return (
        fit_count_model(
            split.train, features, boosting, target=target, row_key=[ROW_ID]
        ),
        split,
    )
