import pytest
from pyspark.sql.functions import col

from tallycast.operators import catalogue
from tallycast.operators.features import (
    feature_panel,
    future_panel,
    build_next_year_rows,
)
from tallycast.operators.matrix import get_latest_rows
from tallycast.operators.panel import MEASURE_COLUMNS, Panel
from tallycast.operators.point_in_time import PRIOR_FEATURES, prior_feature_panel
from tallycast.schemas import REPORT_SCHEMA, create_small_df
from tests.helpers import assert_same_rows, report, collect_rows

# No location has an incident in 2022.
COUNTS_WITH_GAPS = {
    ("G", 2019): 4,
    ("G", 2023): 2,
    ("H", 2019): 1,
    ("H", 2020): 1,
    ("H", 2021): 1,
    ("H", 2023): 8,
    ("K", 2023): 3,
}


def make_panel_from_reports(spark, reports):
    return Panel.from_reports(create_small_df(spark, reports, REPORT_SCHEMA))


def make_panel_from_counts(spark, counts):
    """Build a panel with incidents assigned to quarters round-robin, from Q4 back to Q1."""
    reports = [
        report(f"{year}/{12 - 3 * (i % 4)}/1", location, vehicle=i)
        for (location, year), count in counts.items()
        for i in range(count)
    ]
    return make_panel_from_reports(spark, reports)


def test_catalogue_matches_feature_panel_columns(spark):
    columns = feature_panel(make_panel_from_counts(spark, COUNTS_WITH_GAPS)).columns
    assert columns == [
        "location_name",
        "year",
        "incident_count",
        *catalogue.ALL_FEATURES,
    ]
    subsets = [
        catalogue.ALL_FEATURES,
        catalogue.PAST_ONLY_FEATURES,
        catalogue.ZERO_FILLED_FEATURES,
        catalogue.NEXT_YEAR_FEATURES,
        catalogue.default_features(columns),
    ]
    assert [len(set(subset) & set(columns)) for subset in subsets] == [
        66,
        27,
        27,
        39,
        22,
    ]


def test_lags_include_zero_count_years_but_skip_globally_missing_years(spark):
    features_df = feature_panel(make_panel_from_counts(spark, COUNTS_WITH_GAPS))
    assert features_df.count() == 12
    columns = [
        "year",
        "incident_count_lag1",
        *catalogue.TREND_FEATURES,
        "low_volume_flag",
        "peak_month",
    ]
    assert_same_rows(
        collect_rows(features_df.filter("location_name = 'G'"), *columns),
        [
            (2019, 0, 0, 0, 0, 0, 0, 0, 0, 0, 3),
            (2020, 4, 4, 4, -4, -4, -1, 0, 0, 0, 0),
            (2021, 0, 2, 2, 0, 4, 0, -4, 0, 1, 0),
            (2023, 0, 0, 4 / 3, 2, 2, 5, 0, -4, 1, 9),
        ],
    )


def test_historical_stats_exclude_zero_count_years_and_growth_is_capped(spark):
    latest_df = feature_panel(make_panel_from_counts(spark, COUNTS_WITH_GAPS)).filter(
        "year = 2023"
    )
    columns = [
        "location_name",
        "hist_mean_incidents",
        "hist_min_incidents",
        "hist_std_incidents",
        "yoy_pct_change",
    ]
    assert_same_rows(
        collect_rows(latest_df, *columns),
        [("G", 3, 2, 2**0.5, 5), ("H", 2.75, 1, 3.5, 5), ("K", 3, 3, 0, 5)],
    )


def test_next_year_row_shifts_lags_and_carries_other_features_forward(spark):
    panel = make_panel_from_counts(
        spark, {("A", 2023): 13, ("A", 2024): 12, ("A", 2025): 13}
    )
    latest_row = feature_panel(panel).filter("year = 2025").first()
    next_year_row = future_panel(panel).first()
    expected = {
        "year": (2025, 2026),
        "incident_count_lag1": (12, 13),
        "incident_count_lag3": (0, 13),
        "incident_rolling_avg_3y": (12.5, 12.666667),
        "trend_acceleration": (2, 2),
        "yoy_pct_change": (0.083333, 0.083333),
        "lag_diff_12": (-1, 1),
        "lag_diff_23": (0, -1),
        "cv": (0.042245, 0.042245),
        "weighted_trend": (2.564949, 2.639057),
        "lag1_to_mean_ratio": (0.878049, 0.951220),
        "lag1_to_max_ratio": (0.857143, 0.928571),
        "seasonal_variance": (0.25, 0.25),
        "h1_proportion": (0.461538, 0.461538),
    }
    for name, values in expected.items():
        assert (latest_row[name], next_year_row[name]) == pytest.approx(
            values, abs=1e-6
        ), name


def test_next_year_rows_use_latest_row_per_location_in_sparse_panel(spark):
    sparse_df = feature_panel(make_panel_from_counts(spark, COUNTS_WITH_GAPS)).filter(
        "incident_count > 0 AND year < 2023"
    )
    next_year_df = build_next_year_rows(get_latest_rows(sparse_df), 2022)
    assert collect_rows(
        next_year_df, "location_name", "year", "incident_count_lag1"
    ) == [("G", 2022, 4), ("H", 2022, 1)]


def test_uses_calendar_quarters_and_breaks_peak_ties_by_earliest(spark):
    panel = make_panel_from_reports(
        spark, [report("2024/6/2", "A"), report("2024/4/3", "A")]
    )
    columns = ["q1_count", "q2_count", "q3_count", "q4_count", "peak_month", "peak_day"]
    assert collect_rows(panel.observed, *columns) == [(0, 2, 0, 0, 4, 2)]


@pytest.mark.parametrize(
    ("build", "features"),
    [
        (feature_panel, catalogue.PAST_ONLY_FEATURES),
        (prior_feature_panel, PRIOR_FEATURES),
    ],
)
def test_past_only_features_do_not_leak_current_or_future_years(spark, build, features):
    before, after = (
        collect_rows(
            build(make_panel_from_counts(spark, counts)).filter("year <= 2021"),
            "location_name",
            "year",
            *features,
        )
        for counts in (
            COUNTS_WITH_GAPS,
            COUNTS_WITH_GAPS | {("G", 2021): 30, ("H", 2021): 9, ("K", 2023): 50},
        )
    )
    assert before == after


def test_max_lag_zero_fills_or_adds_lag_columns(spark):
    panel = make_panel_from_counts(spark, COUNTS_WITH_GAPS)
    last_row_filter = "location_name = 'H' AND year = 2023"
    two_lag_df = feature_panel(panel, max_lag=2).filter(last_row_filter)
    assert collect_rows(
        two_lag_df, "incident_count_lag2", "incident_count_lag3", "lag_diff_23"
    ) == [(1, 0, 1)]
    assert "collision_count_lag5" in feature_panel(panel, max_lag=5).columns
    with pytest.raises(ValueError, match="max_lag"):
        feature_panel(panel, max_lag=0)


def test_large_counts_do_not_overflow(spark):
    panel = make_panel_from_counts(spark, {("A", 2023): 1, ("A", 2024): 3})
    scaled = panel.observed.withColumns(
        {
            name: col(name) * 10**12
            for name in MEASURE_COLUMNS
            if name.endswith("_count")
        }
    )
    row = feature_panel(Panel.of(scaled)).filter("year = 2024").first()
    assert (row.lag1_cubed, row.trend_x_lag1) == pytest.approx((1e36, 2e24))
