import random
from functools import partialmethod

import pytest
from pyspark.sql.functions import col, lit

from tallycast.functions.hashing import FINGERPRINT
from tallycast.incremental.fingerprints import SEGMENTS_PER_LEVEL, FingerprintIndex
from tallycast.incremental.log import CompactIncidentLog, IncidentLog
from tallycast.incremental.revisions import CurrentForecasts
from tallycast.incremental.tables import BatchTable, KeyedTable
from tallycast.operators.audits import reconcile_row_counts
from tallycast.operators.panel import count_incidents
from tallycast.plans import published_sql, updates, updates_sql
from tallycast.schemas import REPORT_SCHEMA, SCHEMAS, create_small_df
from tallycast.sources import files
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    report,
    collect_rows,
    fetch_sql_rows,
)


def test_batch_append_is_idempotent_after_reopening(spark, tmp_path):
    BatchTable(spark, tmp_path).append(spark.range(2), 0)
    reopened = BatchTable(spark, tmp_path)
    reopened.append(spark.range(9), 0)
    reopened.append(spark.range(5, 6), 10)
    assert collect_rows(reopened.read()) == [(0, 0), (1, 0), (5, 10)]
    assert collect_rows(reopened.read(after=0)) == [(5, 10)]
    assert collect_rows(reopened.read(after=10)) == []


def test_uncommitted_write_is_ignored(spark, tmp_path):
    BatchTable(spark, tmp_path).append(spark.range(1), 0)
    uncommitted_writer = spark.range(7, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "table_batch=1" / "write_id=cut_short"))

    table = BatchTable(spark, tmp_path)
    assert table.last_batch == 0
    table.append(spark.range(7, 8), 1)
    assert collect_rows(table.read(), "id") == [(0,), (7,)]


def test_upserts_keep_latest_value_per_key_and_reads_start_at_latest_snapshot(
    spark, tmp_path
):
    rng, expected = random.Random(1), {}
    for batch in (0, 1, 2, 3, 4, 7, 8, 9, 10):
        changes = {rng.randrange(8): batch for _ in range(batch % 4)}
        table = KeyedTable(spark, tmp_path, ["key"], snapshot_every=3)
        table.upsert(
            create_small_df(spark, changes.items(), "key int, value int"), batch
        )
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert {
        batch_id for (batch_id,) in collect_rows(table.versions(), "table_batch")
    } == {9, 10}
    lookup_keys = spark.range(4).select(col("id").cast("int").alias("key"))
    assert dict(table.lookup(lookup_keys).collect()) == {
        key: value for key, value in expected.items() if key < 4
    }


@pytest.mark.parametrize("log_type", [IncidentLog, CompactIncidentLog])
@pytest.mark.parametrize("broadcast_reports", [0, 100])
def test_merge_inserts_only_new_incidents_and_returns_counts(
    spark, tmp_path, broadcast_reports, log_type
):
    log = log_type(spark, tmp_path, broadcast_reports=broadcast_reports)
    log.seed(
        create_small_df(
            spark,
            [report("2020/01/05", "A"), report("2024/01/05", "A", vehicle=1)],
            REPORT_SCHEMA,
        )
    )
    feed_rows = [
        report("2020/1/5", "A", "N/A"),
        *[report("2024/1/5", "A")] * 2,
        report("2016/1/1", "B"),
        report("", "B"),
    ]
    feed = create_small_df(spark, feed_rows, REPORT_SCHEMA)

    assert log.merge(feed)._asdict() == {
        "rejected": 1,
        "already_present": 2,
        "inserted": 2,
    }
    assert log.merge(feed.select(*reversed(feed.columns))) == (1, 4, 0)
    assert log.merge(feed.filter("g_date = ''")) == (1, 0, 0)
    assert collect_rows(log.read(), "year", "origin") == [
        (2016, "feed"),
        (2020, "log"),
        (2024, "feed"),
        (2024, "log"),
    ]


@pytest.mark.parametrize("log_type", [IncidentLog, CompactIncidentLog])
def test_merge_rejects_schema_mismatch(spark, tmp_path, log_type):
    log = log_type(spark, tmp_path)
    reports = create_small_df(spark, [report("2020/1/5", "A")], REPORT_SCHEMA)
    log.seed(reports)
    for mismatched_df in (
        reports.drop("g_time"),
        reports.withColumn("vehicle_id", lit(1)),
    ):
        with pytest.raises(ValueError, match="differ from those stored"):
            log.merge(mismatched_df)


@pytest.mark.parametrize("log_type", [IncidentLog, CompactIncidentLog])
def test_reports_with_xxhash64_collision_are_not_deduplicated(
    spark, tmp_path, log_type
):
    # Synthetic test data: these two strings are crafted to collide under XXH64.
    texts = [
        "   ~~~~ " + "x" * 24 + "    ~ ~~" + "x" * 24,
        '4"i^"SK!' + "x" * 24 + "    80>g" + "x" * 24,
    ]
    first_df, second_df = (
        create_small_df(
            spark, [report("2024/1/1", "A", description=text)], REPORT_SCHEMA
        )
        for text in texts
    )
    assert reconcile_row_counts(first_df.union(second_df)).first().rows_kept == 2
    assert collect_rows(count_incidents(first_df.union(second_df), ["year"])) == [
        (2024, 2)
    ]
    log = log_type(spark, tmp_path)
    log.seed(first_df)
    assert log.merge(second_df).inserted == 1


def test_merge_rejects_log_with_incompatible_fingerprint_format(spark, tmp_path):
    reports = create_small_df(spark, [report("2020/1/5", "A")], REPORT_SCHEMA)
    IncidentLog(spark, tmp_path).seed(reports)
    schema_file = f"{tmp_path}/_schema.json"
    files.write_text(
        spark,
        schema_file,
        files.read_text(spark, schema_file).replace(FINGERPRINT, "_fingerprint_low"),
    )
    with pytest.raises(ValueError, match="_fingerprint_low"):
        IncidentLog(spark, tmp_path).merge(reports)


def test_input_origin_column_is_preserved_as_extra_origin(spark, tmp_path):
    log = IncidentLog(spark, tmp_path)
    log.seed(
        create_small_df(
            spark,
            [("2020/1/5", "A", "Hamburg")],
            "g_date string, location_name string, origin string",
        )
    )
    assert collect_rows(log.read(), "origin", "extra_origin") == [("log", "Hamburg")]


@pytest.mark.parametrize(
    ("fan_in", "batches", "paths"), [(3, 22, 5), (SEGMENTS_PER_LEVEL, 101, 10)]
)
def test_compaction_preserves_all_fingerprints_and_limits_listed_paths(
    spark, tmp_path, monkeypatch, fan_in, batches, paths
):
    def open_log_and_index():
        log = BatchTable(spark, tmp_path / "log")
        return log, FingerprintIndex(
            spark, tmp_path / "index", log, "day", fan_in=fan_in
        )

    for batch in range(batches):
        log, index = open_log_and_index()
        log.append(
            spark.sql(
                f"SELECT 2024 AS year, DATE '2024-01-01' AS day, {batch} AS {FINGERPRINT}"
            ),
            batch,
        )
        index.catch_up()
    listed_paths, original_find = [], files.find
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: listed_paths.extend(matches := original_find(*args)) or matches,
    )
    assert collect_rows(open_log_and_index()[1].read(), FINGERPRINT) == [
        (batch,) for batch in range(batches)
    ]
    assert len(listed_paths) == paths


def test_merge_detects_duplicates_after_fingerprint_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        FingerprintIndex, "__init__", partialmethod(FingerprintIndex.__init__, fan_in=2)
    )
    reports = [report(f"{2016 + i}/1/1", "A") for i in range(6)]
    for num_reports in range(1, 7):
        counts = CompactIncidentLog(spark, tmp_path).merge(
            create_small_df(spark, reports[:num_reports], REPORT_SCHEMA)
        )
        assert counts == (0, num_reports - 1, 1)


def test_compact_log_deduplicates_on_description_without_storing_it(spark, tmp_path):
    log = CompactIncidentLog(spark, tmp_path)
    log.seed(
        create_small_df(
            spark,
            [report("2020/1/5", "A", description=text) for text in "xyx"],
            REPORT_SCHEMA,
        )
    )
    assert log.read().count() == 2
    assert "description" not in log.read().columns


@pytest.mark.parametrize("seed", [1, 2])
def test_handles_out_of_order_and_replayed_revisions(
    spark, awkward_dir, tmp_path, seed
):
    forecasts = list(EDGE_CASE_TABLES["issued_forecasts"])
    random.Random(seed).shuffle(forecasts)
    for start in (0, 1, 2, 0):
        table = CurrentForecasts(spark, tmp_path)
        table.apply(
            create_small_df(spark, forecasts[start::3], SCHEMAS["issued_forecasts"])
        )
    assert table.read(after=2).isEmpty()
    expected = fetch_sql_rows(
        f"SELECT forecast_id FROM ({published_sql.CURRENT_FORECASTS})", awkward_dir
    )
    assert_same_rows(collect_rows(table.read(), "forecast_id"), expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(updates.merge_feed_into_log, updates_sql.MERGED_LOG, id="log"),
        pytest.param(
            updates.upsert_location_year_panel, updates_sql.UPDATED_PANEL, id="panel"
        ),
        pytest.param(
            updates.upsert_current_forecasts,
            published_sql.CURRENT_FORECASTS,
            id="forecasts",
        ),
    ],
)
def test_update_jobs_are_idempotent(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, output_dir=tmp_path)
    assert_matches_sql(job(spark, awkward_dir, output_dir=tmp_path), sql, awkward_dir)
