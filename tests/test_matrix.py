import logging
from math import nan

import pytest

from tallycast.errors import MissingColumnsError, NotEnoughHistoryError
from tallycast.operators.feature_checks import (
    compute_target_correlations,
    profile_feature_values,
)
from tallycast.operators.matrix import (
    align_features,
    get_candidate_features,
    split_by_year,
)
from tallycast.schemas import create_small_df
from tests.helpers import assert_same_rows, collect_rows


def make_counts_df(spark, *rows):
    return create_small_df(spark, rows, "year int, incident_count long")


def test_candidate_features_are_numeric_columns_excluding_keys_and_targets(spark):
    schema = "id long, year int, incident_count long, incident_count_log double, hurt int, `a.b` decimal, note string"
    df = create_small_df(spark, [], schema)
    assert get_candidate_features(df) == ["id", "hurt", "a.b"]
    assert get_candidate_features(df, "hurt", ["id"]) == ["a.b"]
    assert collect_rows(
        profile_feature_values(df, ["a.b"]), "feature", "finite_count", "is_constant"
    ) == [("a.b", 0, True)]


def test_split_defaults_to_latest_year_and_logs_row_counts(spark, caplog):
    df = make_counts_df(
        spark,
        (2019, None),
        (2021, 1),
        (2021, -1),
        (2022, 2),
        (2022, 2),
        (2023, 5),
        (2023, None),
    )
    with caplog.at_level(logging.INFO, "tallycast"):
        split = split_by_year(df, log_target=False)
    assert (split.train_years, split.test_year, split.train_rows, split.test_rows) == (
        (2021, 2022),
        2023,
        3,
        1,
    )
    assert collect_rows(split.test) == [(2023, 5, "test", 5.0)]
    assert "(2021, 2022): 3 rows. Test year 2023: 1 rows" in caplog.text


@pytest.mark.parametrize(
    "rows", [[], [(2022, 1), (2023, 1)], [(2021, 1), (2022, None), (2023, 1)]]
)
def test_split_raises_without_training_rows(spark, rows):
    with pytest.raises(NotEnoughHistoryError, match="No labelled row"):
        split_by_year(make_counts_df(spark, *rows))


def test_split_requires_target_column(spark):
    with pytest.raises(MissingColumnsError, match="lacks injury_count"):
        split_by_year(make_counts_df(spark), "injury_count")


def test_align_features_orders_columns_and_warns_about_missing_features(spark, caplog):
    aligned = align_features(
        create_small_df(spark, [(1, nan, 3)], "id int, a double, b int"),
        ["b", "gone", "a"],
        ["id"],
    )
    assert aligned.first().asDict() == {"id": 1, "b": 3.0, "gone": 0.0, "a": 0.0}
    assert aligned.columns == ["id", "b", "gone", "a"]
    assert "count as 0: gone" in caplog.text


def test_flags_perfectly_correlated_feature_but_not_constant_feature(spark):
    df = spark.range(4).selectExpr(
        "id AS incident_count", "-3 * id AS mirror", "0.1 AS flat", "id % 3 AS loose"
    )
    assert_same_rows(
        compute_target_correlations(df, ["mirror", "flat", "loose"]).collect(),
        [
            ("flat", 4, None, False),
            ("loose", 4, 55**-0.5, False),
            ("mirror", 4, -1.0, True),
        ],
    )
