import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallycast.llm import hamming_join, jobs
from tallycast.llm.components import connected_components
from tallycast.llm.hamming_join import find_spanning_edges
from tallycast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tallycast.llm.vantage_tree import VantagePointTree
from tests.llm.corpora import (
    make_edge_case_rows,
    make_random_text,
    table,
    to_multiset,
    make_edge_case_text,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, frozenset([src])) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(values, max_distance):
    bits = np.array([value % 2**64 for value in values], np.uint64)
    return [
        (values[i], values[j])
        for i, j in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def brute_force_groups(rows):
    fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        find_near_pairs([value for _, value in fingerprints], 4)
    )
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                i
                for i, other in fingerprints
                if other in components[value] and i is not None
            ),
            default=None,
        )


def make_chained_fingerprints(count):
    """Generate chains of fingerprints that differ by up to six bits per step, plus one dense cluster."""
    rng, values = random.Random(0), [0]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(
            rng.choices(
                [values[-1] ^ flip_mask, rng.getrandbits(64), flip_mask], [8, 1, 1]
            )[0]
        )
    return sorted({value - 2**63 for value in values})


def test_fingerprints_match_reference_implementation():
    texts = [make_edge_case_text(i, i) for i in range(200)] + [
        make_random_text(0, 20_000),
        "x" * 70_000 + " y z",
    ]
    assert [fingerprint(text.encode(), 4, 42) for text in texts] == list(
        map(plain_fingerprint, texts)
    )


def test_vantage_point_tree_prunes_branches_without_missing_neighbours():
    points = np.random.default_rng(0).integers(0, 2**64, 4000, dtype=np.uint64)
    tree = VantagePointTree.of(points, 7)
    point_indices, leaves = tree.leaves_near(points, 4)
    assert set(
        enumerate(tree.leaves_of(points ^ np.uint64(0x8000_0100_0020_0001)))
    ) <= set(zip(point_indices, leaves))
    assert len(point_indices) < 0.4 * len(points) * 2**7


@pytest.mark.parametrize(
    ("shard_size", "distance"), [(10_000, 4), (200, 4), (20, 4), (150, 2)]
)
def test_spanning_edges_match_all_pairs_components_for_any_shard_size(
    spark, shard_size, distance
):
    values = make_chained_fingerprints(3000)
    fingerprints_df = table(
        spark, [(value,) for value in values], "value long"
    ).selectExpr("value AS fingerprint")
    edges = find_spanning_edges(fingerprints_df, distance, shard_size).collect()
    expected = find_connected_components(
        pair for pair in find_near_pairs(values, distance) if pair[0] != pair[1]
    )
    assert set(find_connected_components(edges).values()) == set(expected.values())


@pytest.mark.parametrize("trees", [2, 5000, 10**7])
def test_near_fingerprints_share_blocking_key_for_any_tree_count(trees):
    masks = hamming_join._key_masks(trees, 4)
    rng = random.Random(0)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)
    assert all(2 ** mask.bit_count() > trees for mask in masks)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:]),
        (nodes[1], nodes[0]),
    ]
    expected = [
        (node, min(component))
        for node, component in find_connected_components(edges).items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(table(spark, edges, "a long, b long").select("a", "b"))
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def copies():
    text = make_random_text("original", 2000)
    return [
        (5, text),
        (3, text.replace("k", "K")),
        (8, f"{text} more"),
        (None, text),
        (905, text),
        *make_edge_case_rows(3000),
    ]


def test_groups_near_duplicates_with_edge_case_rows(spark, copies):
    result_rows = find_near_duplicate_groups(table(spark, copies)).collect()
    assert to_multiset(
        (i, value % 2**64, component_id) for i, value, component_id in result_rows
    ) == to_multiset(brute_force_groups(copies))
    assert {row.component_id for row in result_rows if row.doc_id in (3, 5, 8)} == {3}


def test_deduplication_keeps_exactly_one_row_per_group(spark, copies):
    documents_df = table(spark, copies)
    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert to_multiset(deduplicated_rows) <= to_multiset(documents_df)
    assert to_multiset((row.doc_id,) for row in deduplicated_rows) == to_multiset(
        (i,) for i in (3, 901, 904, None, 905, 906, 906)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, tiny_dir, tiny_documents):
    expected = brute_force_groups([(d["doc_id"], d["text"]) for d in tiny_documents])
    assert to_multiset(jobs.simhash_groups(spark, tiny_dir)) == to_multiset(
        (i, f"{value:016x}", component_id) for i, value, component_id in expected
    )
