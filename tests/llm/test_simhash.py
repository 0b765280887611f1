from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from flightops.llm import queries, simhash
from flightops.llm.bk_trees import BKForest
from flightops.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, f"{generate_text(n % 3, 300)} {generate_text(n, n % 7)}")
        for n in range(100, 160)
    ),
]


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return components


def find_pairs_within_radius(nodes, radius):
    return [
        (left, right)
        for left in nodes
        for right in nodes
        if hamming_distance(left, right) <= radius
    ]


def reference_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    nodes = {value for _, value in fingerprints}
    components = reference_components(nodes, find_pairs_within_radius(nodes, 4))
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                n
                for n, other in fingerprints
                if other in components[value] and n is not None
            ),
            default=None,
        )


def generate_clustered_fingerprints(seed, size):
    """Generate distinct fingerprints: near-neighbour chains, a dense cluster varying in only ten bits, and random values."""
    rng, values = Random(seed), [0]
    for index in range(size):
        neighbour = values[-1] ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        values.append(neighbour if index % 20 else rng.getrandbits(64))
    values += [values[1] ^ rng.getrandbits(10) for _ in range(size)]
    return np.unique(np.array(values, np.uint64).view(np.int64))


def test_sample_clusters_match_reference(spark, sample_dir):
    expected = [
        (n, f"{value:016x}", cluster_id)
        for n, value, cluster_id in reference_dedup(sample_rows(sample_dir))
    ]
    assert_same_rows(
        collect_tuples(queries.near_duplicates(spark, sample_dir)), expected
    )


@pytest.mark.usefixtures("spread_out")
def test_edge_case_clusters_match_reference(spark):
    actual = collect_tuples(simhash.find_near_duplicates(documents(spark, ROWS)))
    assert_same_rows(
        ((n, value % 2**64, cluster_id) for n, value, cluster_id in actual),
        reference_dedup(ROWS),
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    expected = [EDGE_CASE_ROWS[index] for index in (0, 4, 5, 7, 10, 12, 14)]
    assert_same_rows(
        collect_tuples(simhash.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))),
        collect_tuples(documents(spark, expected)),
    )


@pytest.mark.parametrize(
    "radius, forest_size, broadcast_bytes",
    [(4, 4096, 0), (4, 40, 2**20), (4, 40, 0), (1, 99, 0)],
)
def test_sharded_spanning_edges_are_sparse_and_preserve_components(
    spark, radius, forest_size, broadcast_bytes
):
    nodes = generate_clustered_fingerprints(1, 400).tolist()
    config = simhash.SimHash(
        max_distance=radius, forest_size=forest_size, broadcast_bytes=broadcast_bytes
    )
    edges = collect_tuples(
        simhash.build_spanning_edges(
            create_local_df(spark, zip(nodes), "fingerprint bigint"), config
        )
    )
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_pairs_within_radius(nodes, radius)
    )
    assert forest_size < len(nodes) or len(edges) < 5 * len(nodes)


@settings(deadline=None, max_examples=25)
@given(st.integers(), st.integers(0, 64))
def test_bk_tree_radius_search_matches_brute_force(seed, radius):
    values = generate_clustered_fingerprints(seed, 30)
    forest = BKForest.build(values, values % 2)
    query_indices, node_indices = map(
        np.concatenate, zip(*forest.search(values, values % 2, radius))
    )
    expected = [
        (left, right)
        for left, right in find_pairs_within_radius(values.tolist(), radius)
        if left % 2 == right % 2
    ]
    assert_same_rows(
        zip(values[query_indices].tolist(), forest.fingerprints[node_indices].tolist()),
        expected,
    )


@given(st.integers(0, 10**11), st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicates_share_a_bucket_at_any_corpus_size(size, flipped_bits):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in simhash.build_block_masks(size, 4)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
