from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallycast.concurrency import map_concurrently
from tallycast.workspace import (
    CHECKPOINT_DIR_KEY,
    OUTPUT_DIR_KEY,
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from tests.helpers import collect_rows


def make_fake_session(master, checkpoint_dir, output_dir=None):
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    session = Mock()
    session.conf = {CHECKPOINT_DIR_KEY: checkpoint_dir, OUTPUT_DIR_KEY: output_dir}
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_configured_dir_holds_checkpoints_and_unique_output_dir_per_run():
    session = make_fake_session("yarn", "hdfs:///shared")
    first_dir = resolve_output_folder(session, "job")
    second_dir = resolve_output_folder(session, "job")
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_uses_output_dir_if_configured_and_warns_of_expiry_otherwise(caplog):
    assert resolve_output_folder(
        make_fake_session("yarn", "hdfs:///shared", "hdfs:///kept"), "job"
    ).startswith("hdfs:///kept/job-")
    assert "expire" not in caplog.text
    resolve_output_folder(make_fake_session("yarn", "hdfs:///shared"), "job")
    assert "expire" in caplog.text


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, None))


def test_local_mode_falls_back_to_local_dir():
    assert Path(get_shared_folder(make_fake_session("local[*]", None))).is_dir()


def test_materialized_dataframe_reads_from_checkpoint_instead_of_source(
    spark, tmp_path
):
    def list_checkpoints():
        return set(Path(urlparse(get_shared_folder(spark)).path).rglob("rdd-*"))

    spark.range(3).write.parquet(f"{tmp_path}/source")
    existing_checkpoints = list_checkpoints()
    materialized_df = materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(0).write.parquet(f"{tmp_path}/source", mode="overwrite")
    assert len(list_checkpoints() - existing_checkpoints) == 1
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "planning")
    try:
        results = map_concurrently(
            spark, lambda item: (item, sc.getLocalProperty("owner")), range(20)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(item, "planning") for item in range(20)]
