"""Feature selection and training avoid redundant work, and these optimizations do not change their results."""

from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.ml.regression import RandomForestRegressor

from tallycast.functions.hashing import FINGERPRINT, fingerprint
from tallycast.incremental.panel import StoredPanel
from tallycast.learning import selection
from tallycast.learning.examples import LABEL_COLUMN
from tallycast.operators import cleaning
from tallycast.plans import streams
from tallycast.settings import BoostingSettings, ForestSettings
from tests.helpers import append_parquet_file, report, collect_rows

SMALL_BOOSTING = BoostingSettings(trees=2, learning_rate=0.5)
SMALL_FOREST = ForestSettings(trees=2, max_depth=4)
TIMEOUT_SECONDS = 240


@pytest.fixture(scope="module")
def depots_dir(tmp_path_factory):
    """Write synthetic reports covering twenty depots over five years, plus a feed with one new report."""
    data_dir = tmp_path_factory.mktemp("depots")
    reports = [
        report(
            f"{year}/{1 + bus % 12}/1",
            f"Depot {depot}",
            injury="Bruise" if bus % 3 else None,
            vehicle=bus,
        )
        for depot in range(20)
        for year in range(2020, 2025)
        for bus in range(1 + depot + year * depot % 3)
    ]
    append_parquet_file(data_dir, "incidents", reports)
    append_parquet_file(
        data_dir, "incident_feed", [(1, 0, *report("2024/3/2", "Depot 1"))]
    )
    return str(data_dir)


@pytest.fixture
def groves(monkeypatch):
    """Record the estimator and training DataFrame of every random forest fit."""
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def record_fit(forest, train_df):
        fit_calls.append((forest, train_df))
        return original_fit(forest, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", record_fit)
    return fit_calls


def ranking(spark, target="a * b + c"):
    train_df = spark.range(600).selectExpr(
        "id",
        "id % 7 AS a",
        "id % 31 AS b",
        "pmod(hash(id), 90) AS c",
        f"{target} AS incident_count",
    )
    return collect_rows(
        selection.select_features(
            train_df, ["a", "b", "c"], 1, SMALL_FOREST, row_key=["id"]
        ).ranking
    )


def test_forests_cache_node_ids_without_changing_ranking(spark, groves, monkeypatch):
    ranking_with_cache = ranking(spark)
    fit = RandomForestRegressor.fit
    assert [forest.getCacheNodeIds() for forest, _ in groves] == [True] * 4
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda forest, df: fit(forest.setCacheNodeIds(False), df),
    )
    assert ranking(spark) == ranking_with_cache


@pytest.mark.parametrize(
    ("others", "columns", "hashed"),
    [
        (["id % 5 AS bus"], ["location_name", "year"], ["bus"]),
        (["id % 5 AS bus"], ["year"], ["location_name", "bus"]),
        (
            ["id % 5 AS bus"],
            ["location_name", FINGERPRINT],
            ["g_date", "location_name", "bus"],
        ),
        ([], ["location_name", "year"], []),
    ],
)
def test_deduplication_hashes_only_columns_not_compared_directly(
    spark, monkeypatch, others, columns, hashed
):
    key_exprs = [
        "concat('2020/3/', 1 + id % 2) AS g_date",
        "concat('Depot ', id % 3) AS location_name",
    ]
    reports_df = spark.range(90).selectExpr(*key_exprs, *others)
    monkeypatch.setattr(cleaning, "fingerprint", Mock(wraps=fingerprint))
    assert (
        cleaning.select_incident_facts(reports_df, columns).count()
        == reports_df.distinct().count()
    )
    assert cleaning.fingerprint.call_args.args[0].names == hashed


@pytest.mark.parametrize(
    ("target", "is_count"), [("a * b + c", True), ("a * b + c / 7", False)]
)
def test_rows_are_sorted_by_label_only_when_importances_are_unaffected(
    spark, groves, monkeypatch, target, is_count
):
    expected_ranking = ranking(spark, target)
    for forest, train_df in groves:
        labels = [label for (label,) in train_df.select(LABEL_COLUMN).collect()]
        assert (labels == sorted(labels)) == (is_count and not forest.getBootstrap())
    monkeypatch.setattr(selection, "_by_label", lambda examples: examples)
    assert ranking(spark, target) == expected_ranking


def test_feed_is_aggregated_during_training_and_not_double_counted_on_retry(
    spark, depots_dir, tmp_path, monkeypatch
):
    feed_aggregated = Event()
    original_catch_up = StoredPanel.catch_up

    def catch_up_and_signal(panel):
        original_catch_up(panel)
        feed_aggregated.set()

    def fail_training(*args, **kwargs):
        assert feed_aggregated.wait(TIMEOUT_SECONDS), "The feed waited for the model"
        raise OSError("No room for the model")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="No room for the model"
    ):
        patch.setattr(StoredPanel, "catch_up", catch_up_and_signal)
        patch.setattr(streams, "train_and_save", fail_training)
        streams.stream_forecast_refresh(spark, depots_dir, output_dir=tmp_path)

    forecast_df = streams.stream_forecast_refresh(
        spark, depots_dir, boosting=SMALL_BOOSTING, output_dir=tmp_path
    )
    history_counts = dict(
        spark.read.parquet(f"{depots_dir}/incidents.parquet")
        .groupBy("location_name")
        .count()
        .collect()
    )
    expected_counts = history_counts | {"Depot 1": history_counts["Depot 1"] + 1}
    assert collect_rows(forecast_df, "location_name", "total_count") == sorted(
        expected_counts.items()
    )
