"""Exact top-k inner product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning" (2024). Each vector
component and its negation are separate terms, so the bounds also hold for negative weights. Candidates are
hash-partitioned into shards and queries into groups; each task searches one shard for one group, and the per-shard
results are merged. The sparser or more clustered the vectors are, the more blocks are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tallycast.errors import require_columns
from tallycast.llm.arrays import enumerate_items, run_offsets
from tallycast.llm.tasks import Columns, map_cogroups, get_shuffle_partitions
from tallycast.workspace import materialize_as_parquet

_MAX_BLOCKS_PER_STEP = 8
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SearchLayout:
    """Per-task sizing: about ``shard_size`` candidates, in blocks of ``block_size``, and ``group_size`` queries."""

    shard_size: int = 16_384
    group_size: int = 2048
    block_size: int = 64


def quantise_embedding(embedding: Column | str, scale: float) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``, or null if x is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. A query never matches its own id, and ties are
    broken by the smaller id. The search fails if scores could overflow 64 bits.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate rows are removed, while different vectors that share an id are searched and ranked separately. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize_as_parquet(
        _filter_valid_vectors(queries).withColumn(
            "query", monotonically_increasing_id()
        ),
        "queries",
    )
    candidates = materialize_as_parquet(_filter_valid_vectors(candidates), "candidates")
    n_groups = max(-(-queries.count() // layout.group_size), 1)
    n_shards = max(-(-candidates.count() // layout.shard_size), 1)
    n_partitions = min(
        get_shuffle_partitions(queries.sparkSession), 2 * n_groups * n_shards
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(bucket_col, pmod(F.hash("vec_id", "vector"), lit(n_buckets)))
        df = df.withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
        return df.repartition(n_partitions, "group", "shard")

    matches_df = map_cogroups(
        bucket_and_replicate(queries, "group", n_groups, "shard", n_shards),
        bucket_and_replicate(candidates, "shard", n_shards, "group", n_groups),
        ["group", "shard"],
        partial(_search_shard, k, layout.block_size),
        "query long, query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class BlockIndex:
    """Candidate vectors grouped into blocks by similarity, with a forward index per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        block_rows = _partition_by_similarity(vectors, np.arange(len(ids)), block_size)
        self._ids = [ids[rows] for rows in block_rows]
        self._forward = [np.ascontiguousarray(vectors[rows].T) for rows in block_rows]
        self._maxima = np.array(
            [[*block.max(axis=1), *-block.min(axis=1)] for block in self._forward],
            vectors.dtype,
        )
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches as an array with three rows: query index, candidate id and score."""
        upper_bounds = (
            np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
            @ self._maxima.T
        )
        ranked_blocks = np.argsort(-upper_bounds, axis=1)
        top_k = np.zeros((3, 0), np.int64)
        kth_scores = np.full(len(queries), _LOWEST)
        kth_ids = np.full(len(queries), _HIGHEST)
        n_visited = 0
        while True:
            # Advance a few blocks at a time, so queries that need the same block share one matrix multiplication.
            blocks = ranked_blocks[
                :, n_visited : n_visited + min(n_visited + 1, _MAX_BLOCKS_PER_STEP)
            ]
            n_visited += blocks.shape[1]
            active_queries, positions = np.nonzero(
                np.take_along_axis(upper_bounds, blocks, axis=1) >= kth_scores[:, None]
            )
            if not len(active_queries):
                return top_k
            self.blocks_scored += len(active_queries)
            order = np.argsort(blocks[active_queries, positions])
            active_queries, blocks, matches = (
                active_queries[order],
                blocks[active_queries, positions][order],
                [top_k],
            )
            for start, end in pairwise(run_offsets(blocks).tolist()):
                block_queries = active_queries[start:end]
                ids = self._ids[blocks[start]]
                scores = (queries[block_queries] @ self._forward[blocks[start]]).astype(
                    np.int64
                )
                row, column = np.nonzero(scores >= kth_scores[block_queries, None])
                query_idx, vec_id, score = hits = np.array(
                    [block_queries[row], ids[column], scores[row, column]]
                )
                beats_kth = (score > kth_scores[query_idx]) | (
                    vec_id < kth_ids[query_idx]
                )
                matches.append(hits[:, beats_kth & (vec_id != query_ids[query_idx])])
            query_idx, vec_id, score = top_k = np.hstack(matches)
            top_k = top_k[:, np.lexsort((vec_id, -score, query_idx))]
            rank = enumerate_items(np.diff(run_offsets(top_k[0])))[1] + 1
            queries_with_k_hits, kth_id, kth_score = top_k[:, rank == k]
            kth_ids[queries_with_k_hits], kth_scores[queries_with_k_hits], top_k = (
                kth_id,
                kth_score,
                top_k[:, rank <= k],
            )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    require_columns(df, ["vec_id", "vector"], "table of vectors")
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(isnotnull("vec_id") & ~exists("vector", isnull)).distinct()


def _search_shard(
    k: int, block_size: int, queries: pa.Table, candidates: pa.Table
) -> Columns:
    if not len(queries) or not len(candidates):
        return [], [], [], []
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        ),
    )
    query_matrix = _to_matrix(queries["vector"], n_dims)
    candidate_matrix = _to_matrix(candidates["vector"], n_dims)
    score_bound = (
        np.abs(query_matrix.astype(float))
        @ np.abs(candidate_matrix.astype(float)).max(axis=0)
    ).max()
    if score_bound >= 2.0**62:
        raise OverflowError(
            "These vectors' inner products may not fit in 64 bits; quantise them more coarsely"
        )
    # Floating-point matrix multiplication is much faster, and exact as long as every sum fits in the mantissa.
    dtype = np.float64 if score_bound < 2.0**52 else np.int64
    index = BlockIndex(
        candidates["vec_id"].to_numpy(), candidate_matrix.astype(dtype), block_size
    )
    query_idx, vec_id, score = index.search(
        queries["vec_id"].to_numpy(), query_matrix.astype(dtype), k
    )
    return (
        queries["query"].take(query_idx),
        queries["vec_id"].take(query_idx),
        vec_id,
        score,
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _partition_by_similarity(
    vectors: np.ndarray, rows: np.ndarray, max_size: int
) -> list[np.ndarray]:
    """Recursively bisect ``rows`` on the highest-variance dimension until no group exceeds ``max_size``."""
    if len(rows) <= max_size:
        return [rows]
    rows = rows[np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()])]
    middle = -(-len(rows) // (2 * max_size)) * max_size
    return _partition_by_similarity(
        vectors, rows[:middle], max_size
    ) + _partition_by_similarity(vectors, rows[middle:], max_size)
