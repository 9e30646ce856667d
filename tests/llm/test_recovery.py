"""Fault tolerance tests. Executor-local data can be lost at any time; only the inputs and shared storage are durable."""

import pytest

import corpus_pipeline
from tallycast.llm import jobs

JOBS = [
    jobs.benchmark_leaks,
    jobs.repeated_substrings,
    jobs.token_counts,
    jobs.simhash_groups,
    jobs.personal_data,
    jobs.chat_perspectives,
    jobs.packed_sequences,
    jobs.nearest_embeddings,
    jobs.token_records,
    jobs.language_predictions,
    corpus_pipeline.run,
]


def drop_shuffle_outputs_and_cached_blocks(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_recomputes_same_result_after_executor_data_loss(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = sorted(map(repr, result_df.collect()))
    drop_shuffle_outputs_and_cached_blocks(spark)
    assert sorted(map(repr, result_df.collect())) == expected != []
