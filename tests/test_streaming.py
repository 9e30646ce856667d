"""Test that streaming results match batch results with shuffled micro-batches and a restart after a failure."""

from functools import partialmethod

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.feature import SQLTransformer

from tallycast.incremental.panel import StoredPanel
from tallycast.incremental.tables import BatchTable, KeyedTable
from tallycast.learning.forecasting import FeatureTable
from tallycast.operators.cleaning import clean_incidents, get_rejected_reports
from tallycast.operators.panel import Panel, aggregate_incidents
from tallycast.operators.uploads import parse_uploads, get_skipped_input
from tallycast.plans import streams_sql
from tallycast.plans.streams import stream_error_metrics
from tallycast.plans.uploads import OUTPUT_COLUMNS
from tallycast.schemas import REPORT_COLUMNS
from tallycast.sources.tables import read_table, stream_table
from tallycast.streaming.forecasts import ForecastStream, OverrunStream
from tallycast.streaming.incidents import PanelStream, ReportStream, UploadStream
from tallycast.streaming.monitors import ErrorMonitor, FeedMonitor
from tests import brute_force
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.helpers import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    report,
    collect_rows,
    fetch_sql_rows,
)

NUM_BATCHES = 3


class Stop(Exception):
    pass


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def arriving(spark, data_dir, tmp_path):
    """Return a factory that streams a table as shuffled micro-batches."""

    def make_stream(table):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        for batch_indices in np.array_split(
            np.random.default_rng(7).permutation(len(rows)), NUM_BATCHES
        ):
            append_parquet_file(tmp_path / "arriving", table, rows.take(batch_indices))
        return stream_table(spark, tmp_path / "arriving", table, files_per_batch=1)

    return make_stream


def run_with_failure_and_restart(job_factory, stream_df):
    """Fail after the second batch is written but before Spark commits it to the checkpoint, then resume with a new job."""
    job = job_factory()
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise Stop

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.run(stream_df)
    restarted_job = job_factory()
    restarted_job.run(stream_df)
    return restarted_job


def test_reports_are_stored_or_quarantined_exactly_once(
    spark, data_dir, arriving, tmp_path
):
    job = run_with_failure_and_restart(
        lambda: ReportStream(spark, tmp_path / "job"), arriving("incident_feed")
    )
    assert_matches_sql(job.result(), streams_sql.CLEAN_FEED, data_dir)
    rejected_df = get_rejected_reports(read_table(spark, data_dir, "incident_feed"))
    assert collect_rows(job.quarantine.read(), *rejected_df.columns) == collect_rows(
        rejected_df
    )


def test_uploads_are_loaded_exactly_once(spark, data_dir, arriving, tmp_path):
    job = run_with_failure_and_restart(
        lambda: UploadStream(spark, tmp_path / "job"), arriving("incident_files")
    )
    csv_texts = [
        text
        for (text,) in fetch_sql_rows("SELECT csv_text FROM incident_files", data_dir)
    ]
    assert_same_rows(
        collect_rows(job.result(), *OUTPUT_COLUMNS), brute_force.ingest(csv_texts)
    )
    skipped_df = get_skipped_input(
        parse_uploads(read_table(spark, data_dir, "incident_files"))
    )
    assert collect_rows(job.skipped.read(), *skipped_df.columns) == collect_rows(
        skipped_df
    )


def test_counts_recover_after_failure_between_log_and_panel_writes(
    spark, data_dir, arriving, tmp_path, monkeypatch
):
    stream_df = arriving("incidents")
    original_catch_up = StoredPanel.catch_up

    def fail_on_second_batch(panel):
        if panel.last_batch == 0:
            raise Stop
        original_catch_up(panel)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(StoredPanel, "catch_up", fail_on_second_batch)
        PanelStream(spark, tmp_path / "job").run(stream_df)
    assert_matches_sql(
        PanelStream(spark, tmp_path / "job").run(stream_df),
        streams_sql.LOCATION_YEAR_COUNTS,
        data_dir,
    )


def test_daily_feed_figures(spark, data_dir, arriving, tmp_path):
    job = run_with_failure_and_restart(
        lambda: FeedMonitor(spark, tmp_path / "job"), arriving("incident_feed")
    )
    assert_matches_sql(job.result(), streams_sql.DAILY_FEED_METRICS, data_dir)


def test_running_error_metrics_match_sql(spark, data_dir, arriving, tmp_path):
    job = run_with_failure_and_restart(
        lambda: ErrorMonitor(spark, tmp_path / "job"), arriving("holdout_scores")
    )
    assert_matches_sql(job.result(), streams_sql.RUNNING_ERRORS, data_dir)


def test_each_overrun_is_raised_in_one_batch_and_then_updated(
    spark, data_dir, arriving, tmp_path
):
    history_df, forecasts_df = (
        read_table(spark, data_dir, name) for name in ("incidents", "issued_forecasts")
    )
    job = run_with_failure_and_restart(
        lambda: OverrunStream(spark, tmp_path / "job", history_df, forecasts_df),
        arriving("incident_feed"),
    )
    assert_matches_sql(
        job.result().drop("raised_in_batch"), streams_sql.OVERRUNS, data_dir
    )
    alert_versions_df = BatchTable(spark, tmp_path / "job" / "alerts").read()
    raised_keys = collect_rows(
        alert_versions_df.filter("raised_in_batch = table_batch"),
        "location_name",
        "year",
    )
    assert raised_keys == collect_rows(job.result(), "location_name", "year") != []


def make_stub_model():
    """Return a stub model whose predictions depend on lag, trend and history features."""
    formula = "rint(incident_rolling_avg_3y + abs(incident_trend) + hist_mean_incidents + peak_quarter_count)"
    return SQLTransformer(
        statement=f"SELECT *, bigint({formula}) AS predicted_count FROM __THIS__"
    )


def test_the_live_forecast_equals_batch_scoring(spark, data_dir, arriving, tmp_path):
    history_df = read_table(spark, data_dir, "incidents")
    model = make_stub_model()
    job = run_with_failure_and_restart(
        lambda: ForecastStream(spark, tmp_path / "job", history_df, model),
        arriving("incident_feed"),
    )
    all_reports_df = history_df.unionByName(
        read_table(spark, data_dir, "incident_feed").select(*REPORT_COLUMNS)
    )
    expected_df = FeatureTable.of(
        Panel.of(aggregate_incidents(clean_incidents(all_reports_df)))
    ).forecast(model)
    assert collect_rows(job.result(), *expected_df.columns) == collect_rows(expected_df)


@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
@pytest.mark.parametrize(
    "check",
    [
        test_daily_feed_figures,
        test_each_overrun_is_raised_in_one_batch_and_then_updated,
        test_the_live_forecast_equals_batch_scoring,
    ],
)
def test_streaming_matches_batch_across_snapshots(
    spark, data_dir, arriving, tmp_path, monkeypatch, check
):
    monkeypatch.setattr(
        KeyedTable, "__init__", partialmethod(KeyedTable.__init__, snapshot_every=2)
    )
    check(spark, data_dir, arriving, tmp_path)


def test_only_changed_forecasts_are_upserted_until_year_rollover(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "incidents",
        [report(f"{year}/1/1", name) for year in (2023, 2024) for name in "ABC"],
    )
    delivery_metadata = EDGE_CASE_TABLES["incident_feed"][0][:2]

    def ingest_and_collect_upserts(date, location):
        append_parquet_file(
            tmp_path, "incident_feed", [(*delivery_metadata, *report(date, location))]
        )
        job = ForecastStream(
            spark,
            tmp_path / "job",
            read_table(spark, tmp_path, "incidents"),
            make_stub_model(),
        )
        previous_batch_id = job.forecast.last_batch
        job.run(stream_table(spark, tmp_path, "incident_feed"))
        return collect_rows(
            job.forecast.read(after=previous_batch_id),
            "location_name",
            "year",
            "total_count",
        )

    assert ingest_and_collect_upserts("2024/2/2", "A") == [
        ("A", 2025, 3),
        ("B", 2025, 2),
        ("C", 2025, 2),
    ]
    assert ingest_and_collect_upserts("2023/2/2", "B") == [("B", 2025, 3)]
    assert ingest_and_collect_upserts("2023/02/02", "B") == []
    assert ingest_and_collect_upserts("2025/1/1", "C") == [
        ("A", 2026, 3),
        ("B", 2026, 3),
        ("C", 2026, 3),
    ]


def test_rerun_processes_only_new_files(spark, tmp_path):
    score_rows = EDGE_CASE_TABLES["holdout_scores"]
    for new_rows in (score_rows[:50], score_rows[50:], []):
        append_parquet_file(tmp_path, "holdout_scores", new_rows)
        metrics_df = stream_error_metrics(spark, tmp_path, output_dir=tmp_path / "job")
        assert_matches_sql(metrics_df, streams_sql.RUNNING_ERRORS, tmp_path)


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        pytest.param(
            ReportStream, "incident_feed", streams_sql.CLEAN_FEED, id="reports"
        ),
        pytest.param(
            PanelStream, "incidents", streams_sql.LOCATION_YEAR_COUNTS, id="panel"
        ),
        pytest.param(
            FeedMonitor, "incident_feed", streams_sql.DAILY_FEED_METRICS, id="feed"
        ),
        pytest.param(
            ErrorMonitor, "holdout_scores", streams_sql.RUNNING_ERRORS, id="errors"
        ),
    ],
)
def test_stream_starts_with_empty_source_directory(
    spark, tmp_path, job_type, table, sql
):
    def run_job():
        return job_type(spark, tmp_path / "job").run(
            stream_table(spark, tmp_path, table)
        )

    (tmp_path / f"{table}.parquet").mkdir()
    assert run_job().collect() == []
    append_parquet_file(tmp_path, table, EDGE_CASE_TABLES[table])
    assert_matches_sql(run_job(), sql, tmp_path)


def test_live_forecast_uses_history_when_feed_is_empty(spark, tmp_path):
    append_parquet_file(tmp_path, "incidents", [report("2024/1/1", "A")])
    (tmp_path / "incident_feed.parquet").mkdir()
    job = ForecastStream(
        spark,
        tmp_path / "job",
        read_table(spark, tmp_path, "incidents"),
        make_stub_model(),
    )
    assert collect_rows(
        job.run(stream_table(spark, tmp_path, "incident_feed")), "location_name", "year"
    ) == [("A", 2025)]
