"""Exact Hamming-distance self-join of fingerprints using vantage-point trees.

The top levels of a tree, built from a small sample, partition the fingerprints into shards. Each fingerprint is a
member of one shard and is replicated as a probe (``visiting``) to every later shard whose boundary is within the search
radius. Each shard builds the rest of the tree over its members and queries it with both members and probes.

Each sharding level increases the number of probes by about two thirds, so a tree has at most 16 shards and larger
tables are distributed across multiple trees. The fingerprint is split into ``max_distance + k`` bit fields, and each
combination of ``k`` fields is the blocking key for one set of trees. Two fingerprints within ``max_distance`` bits
match on at least one blocking key, so they are routed to the same tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallycast.llm.arrays import run_offsets, splitmix64
from tallycast.llm.tasks import (
    Batches,
    Columns,
    coalesce_tables,
    map_batches,
    get_shuffle_partitions,
)
from tallycast.llm.vantage_tree import VantagePointTree

_MAX_SHARD_LEVELS = 4
_SAMPLES_PER_SHARD = 256
_MAX_KEY_FIELDS = 3
_LEAF_SIZE = 64
_QUERY_BATCH_SIZE = 8192
_PAIR_BATCH_SIZE = 1 << 19
_ROUTING_BATCH_SIZE = 1 << 18


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges that span the connected components of the near-duplicate graph of distinct ``fingerprint`` values.

    Every pair within ``max_distance`` bits is found, but each shard reduces its pairs to one edge per fingerprint.
    """
    points = fingerprints.select("fingerprint")
    num_shards = max(-(-points.count() // shard_size), 1)
    levels = min((num_shards - 1).bit_length(), _MAX_SHARD_LEVELS)
    sample = (
        points.orderBy(xxhash64("fingerprint")).take(_SAMPLES_PER_SHARD << levels)
        if levels
        else []
    )
    top = VantagePointTree.of(
        np.array(sample, np.int64).ravel().view(np.uint64), levels
    )
    route = partial(
        _route_to_shards, top, -(-num_shards // (1 << levels)), max_distance
    )
    routed = map_batches(
        points, route, "shard long, visiting boolean, points array<long>"
    )
    # The edges a shard keeps depend on probe order, so sort to keep task retries deterministic.
    routed = routed.repartition(
        get_shuffle_partitions(points.sparkSession), "shard"
    ).sortWithinPartitions(*routed.columns)
    return map_batches(
        routed, partial(_find_shard_edges, max_distance), "one long, other long"
    )


def _key_masks(trees: int, max_distance: int) -> list[int]:
    """Return bit masks for the fewest blocking keys that have several distinct values per tree.

    Fingerprints within ``max_distance`` bits match on at least one key.
    """
    if trees == 1:
        return [0]
    for fields_per_key in range(1, _MAX_KEY_FIELDS + 1):
        num_fields = max_distance + fields_per_key
        if 64 // num_fields * fields_per_key > trees.bit_length() + 1:
            break
    field_masks = [
        sum(1 << bit for bit in range(field, 64, num_fields))
        for field in range(num_fields)
    ]
    return [
        sum(selected_masks)
        for selected_masks in combinations(field_masks, fields_per_key)
    ]


def _route_to_shards(
    top: VantagePointTree, trees: int, max_distance: int, batches: Batches
) -> Iterator[Columns]:
    for table in coalesce_tables(map(pa.table, batches), _ROUTING_BATCH_SIZE):
        points = table["fingerprint"].to_numpy().view(np.uint64)
        point_idx, leaves = top.leaves_near(points, max_distance)
        leaf_delta = leaves - top.leaves_of(points)[point_idx]
        points = points[point_idx[leaf_delta >= 0]]
        leaves = leaves[leaf_delta >= 0]
        is_probe = leaf_delta[leaf_delta >= 0] > 0
        for key_idx, mask in enumerate(_key_masks(trees, max_distance)):
            tree_ids = key_idx * trees + (
                splitmix64(points & np.uint64(mask)) % trees
            ).astype(np.int64)
            shard_ids = tree_ids << top.depth | leaves
            order = np.lexsort((is_probe, shard_ids))
            offsets = run_offsets(shard_ids[order], is_probe[order])
            first_idx = order[offsets[:-1]]
            yield shard_ids[first_idx], is_probe[first_idx], pa.ListArray.from_arrays(
                offsets, points[order].view(np.int64)
            )


def _find_shard_edges(max_distance: int, batches: Batches) -> Iterator[Columns]:
    def iter_shard_chunks() -> Iterator[tuple[tuple[int, bool], pa.Table]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            is_probe = batch["visiting"].to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_offsets(shard_ids, is_probe)):
                yield (shard_ids[start], is_probe[start]), pa.table(
                    {"point": batch["points"][start:end].flatten()}
                )

    current_id, shard = None, None
    for (shard_id, is_probe), group in groupby(
        iter_shard_chunks(), key=lambda chunk: chunk[0]
    ):
        tables = (table for _, table in group)
        if not is_probe:
            current_id = shard_id
            shard = _Shard(
                pa.concat_tables(tables)["point"].to_numpy().view(np.uint64),
                max_distance,
            )
            yield from shard.links(shard.members)
        elif shard_id == current_id:
            for table in coalesce_tables(tables, _QUERY_BATCH_SIZE):
                yield from shard.links(table["point"].to_numpy().view(np.uint64))


class _Shard:
    """A vantage-point tree over one shard's fingerprints, with union-find state that persists across queries."""

    def __init__(self, members: np.ndarray, max_distance: int):
        members = members[np.argsort(splitmix64(members))]
        self._max_distance = max_distance
        self._tree = VantagePointTree.of(
            members, (len(members) // _LEAF_SIZE).bit_length()
        )
        member_idx, leaves = self._tree.leaves_near(members, 0)
        self.members = members[member_idx]
        self._leaf_offsets = np.searchsorted(
            leaves, np.arange((1 << self._tree.depth) + 1)
        )
        self._roots = np.arange(len(members))

    def links(self, queries: np.ndarray) -> Iterator[Columns]:
        """Yield one edge per query that matches a member, plus one for each merge of two member components."""
        num_members = len(self.members)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            points = np.concatenate(
                [self.members, queries[batch_start : batch_start + _QUERY_BATCH_SIZE]]
            )
            nodes = np.arange(len(points))
            roots = np.concatenate([self._roots, nodes[num_members:]])
            was_root = roots == nodes
            for pairs in coalesce_tables(
                self._near_pairs(points[num_members:]), _PAIR_BATCH_SIZE
            ):
                roots = _union_components(
                    roots,
                    num_members + pairs["query"].to_numpy(),
                    pairs["member"].to_numpy(),
                )
            self._roots = roots[:num_members]
            is_new_edge = was_root & (points[roots] != points)
            yield points[is_new_edge].view(np.int64), points[roots[is_new_edge]].view(
                np.int64
            )

    def _near_pairs(self, queries: np.ndarray) -> Iterator[pa.Table]:
        query_idx, leaves = self._tree.leaves_near(queries, self._max_distance)
        for run_start, run_end in pairwise(run_offsets(leaves).tolist()):
            leaf_start, leaf_end = self._leaf_offsets[
                leaves[run_start] : leaves[run_start] + 2
            ]
            distances = np.bitwise_count(
                self.members[leaf_start:leaf_end, None]
                ^ queries[query_idx[run_start:run_end]]
            )
            member_pos, query_pos = np.divmod(
                np.flatnonzero(distances <= self._max_distance), run_end - run_start
            )
            if len(member_pos):
                yield pa.table(
                    {
                        "query": query_idx[run_start + query_pos],
                        "member": leaf_start + member_pos,
                    }
                )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the ``src``-``dst`` edges into the union-find array ``roots`` and return each node's minimum connected node."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
