"""Models fitted together in a study share preprocessing and match models fitted individually."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from tallycast.learning.binning import Bins
from tallycast.learning.boosting import ModelSpec
from tallycast.learning.model import fit_count_model, fit_count_models
from tallycast.plans.inputs import load_features
from tallycast.settings import BoostingSettings
from tests.helpers import append_parquet_file, assert_same_rows, report, collect_rows

SMALL_BOOSTING = BoostingSettings(trees=2, learning_rate=0.5)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Build features from synthetic reports covering twenty depots over five years."""
    data_dir = tmp_path_factory.mktemp("depots")
    reports = [
        report(f"{year}/3/1", f"Depot {depot}", vehicle=vehicle)
        for depot in range(20)
        for year in range(2020, 2025)
        for vehicle in range(1 + depot + year * depot % 3)
    ]
    append_parquet_file(data_dir, "incidents", reports)
    return load_features(spark, str(data_dir))


@pytest.fixture
def binnings(monkeypatch):
    monkeypatch.setattr(Bins, "of", Mock(wraps=Bins.of))
    return Bins.of


def test_models_fitted_together_match_models_fitted_individually(spark, binnings):
    train_df = spark.range(600).selectExpr(
        "id",
        "id % 7 AS a",
        "id % 31 AS b",
        "pmod(hash(id), 90) AS c",
        "a * b + c AS incident_count",
    )
    specs = [
        ModelSpec(["c", "a"], SMALL_BOOSTING),
        ModelSpec(["b", "c"], replace(SMALL_BOOSTING, bulk_bins=4)),
        ModelSpec(["a", "b", "c"], replace(SMALL_BOOSTING, max_depth=5)),
    ]
    models = fit_count_models(train_df, specs, row_key=["id"])
    assert binnings.call_count == 2
    for spec, actual in zip(specs, models, strict=True):
        expected = fit_count_model(train_df, *spec, row_key=["id"])
        assert (replace(actual, trees=None), actual.trees.bins) == (
            replace(expected, trees=None),
            expected.trees.bins,
        )
        assert_same_rows(
            *(
                collect_rows(model.transform(train_df), "id", "score")
                for model in (actual, expected)
            )
        )
