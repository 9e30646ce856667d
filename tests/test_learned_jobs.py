"""Tests for the model training jobs, run on the sample tables.

Inputs and metadata are checked exactly, and predictions are evaluated on held-out rows. The ensembles
use a tenth of the default number of trees and ten times the learning rate, which gives the same accuracy.
"""

import json
from unittest.mock import Mock

import numpy as np
import pytest
from tallycast.incremental.models import EvaluatedModel, ModelRegistry
from tallycast.incremental.tables import BatchTable
from tallycast.learning.model import CountModel
from tallycast.operators.catalogue import ALL_FEATURES
from tallycast.plans import features_sql, sites, sites_sql, streams, updates_sql
from tallycast.plans.features import future_features
from tallycast.plans.inputs import load_features
from tallycast.settings import BoostingSettings, ForestSettings
from tallycast.sources.tables import read_table
from tests.helpers import assert_same_rows, report, collect_rows, fetch_sql_rows

SMALL_BOOSTING = BoostingSettings(trees=15, learning_rate=0.3)
SMALL_FOREST = ForestSettings(trees=20)


def relative_mae(actual, predicted):
    """Return the mean absolute error relative to a baseline that always predicts the mean."""
    return (actual - predicted).abs().mean() / (actual - actual.mean()).abs().mean()


def rank_correlation(x, y):
    return x.rank().corr(y.rank())


def assert_ranked(forecast):
    sorted_forecast = forecast.sort_values(
        ["predicted_count", "location_name"], ascending=[False, True]
    )
    assert list(sorted_forecast.forecast_rank) == list(range(1, len(forecast) + 1))


def assert_counts_match_scores(predictions):
    assert list(predictions.predicted_count) == list(
        np.rint(np.expm1(predictions.score)).clip(lower=0)
    )


@pytest.fixture(scope="module")
def counts(sample_dir):
    rows = fetch_sql_rows(
        f"SELECT location_name, year, incident_count FROM ({features_sql.DENSE_PANEL})",
        sample_dir,
    )
    return {(location, year): count for location, year, count in rows}


@pytest.fixture(scope="module")
def years(counts):
    return sorted({year for _, year in counts})


@pytest.fixture(scope="module")
def latest(counts, years):
    return {
        location: count
        for (location, year), count in counts.items()
        if year == years[-1]
    }


def test_champion_keeps_serving_after_tie_or_interrupted_promotion(
    spark, tiny_dir, tmp_path, monkeypatch
):
    feature_table = load_features(spark, tiny_dir)
    champion, challenger = (
        feature_table.fit(["cv"], BoostingSettings(trees=1)) for _ in range(2)
    )
    ModelRegistry(spark, tmp_path).install(champion)
    assert not ModelRegistry(spark, tmp_path).settle(
        2025, EvaluatedModel(champion, 2.0, 3.0), EvaluatedModel(challenger, 2.0, 2.5)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "append", Mock(side_effect=InterruptedError))
        ModelRegistry(spark, tmp_path).settle(
            2025,
            EvaluatedModel(champion, 2.0, 3.0),
            EvaluatedModel(challenger, 1.0, 2.5),
        )
    assert ModelRegistry(spark, tmp_path).serving().id == champion.id


def test_forecast_refresh_includes_feed_and_reuses_saved_model(
    spark, sample_dir, tmp_path
):
    forecast_df = streams.stream_forecast_refresh(
        spark, sample_dir, boosting=SMALL_BOOSTING, output_dir=tmp_path
    )
    totals_sql = f"""
        SELECT location_name, newest + 1, count(*) FILTER (year = newest), count(*)
        FROM (SELECT *, max(year) OVER () AS newest FROM ({updates_sql.MERGED_LOG})) GROUP BY ALL
    """
    assert_same_rows(
        forecast_df.drop("predicted_count").collect(),
        fetch_sql_rows(totals_sql, sample_dir),
    )
    predictions = forecast_df.toPandas()
    assert rank_correlation(predictions.predicted_count, predictions.last_count) > 0.8

    saved_model_json = (tmp_path / "model" / "model.json").read_text()
    assert collect_rows(
        streams.stream_forecast_refresh(spark, sample_dir, output_dir=tmp_path)
    ) == collect_rows(forecast_df)
    assert (tmp_path / "model" / "model.json").read_text() == saved_model_json


def test_distance_and_fleet_size_are_top_ranked_site_features(spark, sample_dir):
    ranking = sites.select_site_features(spark, sample_dir, forest=SMALL_FOREST)
    assert collect_rows(ranking.where("feature_rank <= 2"), "feature") == [
        ("fleet_size",),
        ("vehicle_km",),
    ]
    assert (ranking.count(), ranking.where("selected").count()) == (9, 4)


def test_site_feature_selection_supports_custom_target(spark, tiny_dir):
    ranking = sites.select_site_features(
        spark, tiny_dir, target="fleet_size", count=1, forest=SMALL_FOREST
    )
    assert (ranking.count(), collect_rows(ranking.where("selected"), "feature")) == (
        8,
        [("vehicle_km",)],
    )


def test_site_model_beats_baseline_on_test_year(spark, sample_dir, tmp_path):
    predictions = sites.train_site_model(
        spark, sample_dir, boosting=SMALL_BOOSTING, model_dir=tmp_path
    ).toPandas()
    ids_by_split = dict(
        fetch_sql_rows(
            f"SELECT split, list(return_id) FROM ({sites_sql.SPLIT_AT_2024}) GROUP BY 1",
            sample_dir,
        )
    )
    assert sorted(predictions.return_id) == sorted(ids_by_split["test"])
    assert relative_mae(predictions.incident_count, predictions.predicted_count) < 0.7
    model = CountModel.load(spark, tmp_path)
    assert (list(model.features), model.train_rows) == (
        sites_sql.FEATURE_COLUMNS,
        len(ids_by_split["train"]),
    )


def test_site_model_supports_custom_features_target_and_test_year(spark, awkward_dir):
    options = {"features": ["fleet_size"], "target": "rain_days", "test_year": 2023}
    predictions = sites.train_site_model(
        spark, awkward_dir, boosting=SMALL_BOOSTING, **options
    ).toPandas()
    assert set(predictions.year) == {2023}
    assert relative_mae(predictions.rain_days, predictions.predicted_count) < 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_site_model_scores_are_unchanged_after_save_and_load(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = sites.score_with_saved_model(
        spark, data_dir, boosting=SMALL_BOOSTING
    ).toPandas()
    assert [(len(set(predictions.return_id)),)] == fetch_sql_rows(
        "SELECT count(*) FROM site_features", data_dir
    )
    assert list(predictions.score) == list(predictions.score_before_save)
    assert_counts_match_scores(predictions)
