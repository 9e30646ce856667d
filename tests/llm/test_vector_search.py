import numpy as np
import pytest

from tallycast.llm import jobs
from tallycast.llm.vector_search import (
    BlockIndex,
    SearchLayout,
    quantise_embedding,
    top_k_search,
)
from tests.helpers import assert_matches_sql
from tests.llm.corpora import table, to_multiset

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(("largest", "k"), [(1, 7), (50, 1), (2**29, 3), (5, 1000)])
def test_results_are_exact_across_shards_groups_and_ties(spark, largest, k):
    rng = np.random.default_rng(largest)
    rows = list(
        zip(
            rng.permutation(400).tolist(),
            rng.integers(-largest, largest + 1, (400, 4)).tolist(),
        )
    )
    layout = SearchLayout(shard_size=150, group_size=20, block_size=4)
    result_df = top_k_search(
        table(spark, rows[:30], VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        k,
        layout,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[:30], rows, k))


def test_most_blocks_are_pruned_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-50, 50, (32, 16)), 64, axis=0) + rng.integers(
        -2, 3, (2048, 16)
    )
    ids = np.arange(2048)
    index = BlockIndex(ids, vectors, 16)
    query_indices, vec_ids, scores = index.search(ids[::100], vectors[::100], 5)
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force_top_k(rows[::100], rows, 5)
    ]
    assert list(zip(100 * query_indices, vec_ids, scores)) == expected
    assert index.blocks_scored < 0.3 * 21 * 128


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    rows = [(1, [0.5, -0.001]), (1, [0.5, -0.001]), (2, [1.0]), (3, []), *invalid_rows]
    embeddings = table(spark, rows, "vec_id long, embedding array<double>")
    vectors = embeddings.withColumn("vector", quantise_embedding("embedding", 64))
    valid_rows = [(1, [32, -1]), (2, [64]), (3, [])]
    assert to_multiset(top_k_search(vectors, vectors, 5)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_empty_tables(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    one_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_k_search(empty_df, one_row_df, 3).collect()
        == top_k_search(one_row_df, empty_df, 3).collect()
        == []
    )
    assert top_k_search(one_row_df, one_row_df, 3).collect() == []


def test_job_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, tiny_dir), jobs.NEAREST_EMBEDDINGS_SQL, tiny_dir
    )
