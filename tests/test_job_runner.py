import pytest

from tallycast import jobs
from tallycast.plans import features, features_sql
from tests.helpers import append_parquet_file, assert_matches_sql, report, collect_rows


def test_cli_options_use_types_and_defaults_from_job_signature():
    argv = "hyperparameter_search --data-dir tables --depths 2 4".split()
    options = jobs.build_parser().parse_args(argv)
    assert (options.depths, options.rates) == ([2, 4], (0.03, 0.1))
    with pytest.raises(SystemExit):
        jobs.build_parser().parse_args([*argv, "--horizon", "2"])


def test_stored_panel_is_used_only_when_incident_log_is_missing(
    spark, tiny_dir, tmp_path
):
    jobs.main(
        ["location_year_panel", "--data-dir", tiny_dir, "--result-dir", str(tmp_path)]
    )
    assert_matches_sql(
        features.build_feature_panel(spark, tmp_path),
        features_sql.FEATURE_PANEL,
        tiny_dir,
    )
    assert_matches_sql(
        features.point_in_time_features(spark, tmp_path),
        features_sql.PRIOR_FEATURES,
        tiny_dir,
    )

    append_parquet_file(tmp_path, "incidents", [report("2024/1/1", "A")])
    assert collect_rows(
        features.dense_panel(spark, tmp_path), "location_name", "year"
    ) == [("A", 2024)]


def test_result_is_printed_when_result_dir_is_omitted(spark, tiny_dir, capsys):
    jobs.main(["cleaning_audit", "--data-dir", tiny_dir])
    assert "rows_loaded" in capsys.readouterr().out
