"""Test that cover tree search finds exactly the same pairs as a brute-force all-pairs comparison."""

from itertools import product

import numpy as np
import pytest

from tallybook.llm import cover_tree
from tallybook.llm.cover_tree import CoverTree, find_linked_node_pairs
from tallybook.llm.embedding_dedup import (
    BUNDLE_BYTES,
    find_near_duplicate_vectors,
    find_similar_pairs,
    trees_per_bundle,
)
from tests.llm.corpus import make_embeddings_df, reference_component_labels, to_multiset


def generate_clustered_vectors(seed: int, size: int, dimensions: int) -> np.ndarray:
    """Generate vectors around a few centres with widely varying noise, including exact and scaled duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))[rng.integers(0, 6, size)]
    vectors = centres + rng.normal(size=(size, dimensions)) * rng.choice(
        [0, 1e-7, 0.03, 0.2, 0.3, 3], (size, 1)
    )
    return (vectors * rng.choice([1, 2, 0.3], (size, 1))).astype(np.float32)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


def tree_of(points: np.ndarray) -> CoverTree:
    return CoverTree.build(
        np.arange(len(points)), np.ones(len(points), int), points, np.zeros(len(points))
    )


def collect_linked_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> list[tuple[int, int]]:
    return sorted(
        pair
        for nodes in find_linked_node_pairs(left, right, min_cosine)
        for a, b in zip(*nodes)
        for pair in product(
            left.ids[left.low[a] : left.high[a]],
            right.ids[right.low[b] : right.high[b]],
        )
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = tree_of(normalize_vectors(generate_clustered_vectors(0, 400, 3)))
    for node in np.flatnonzero(tree.radius > cover_tree.DISTANCE_TOLERANCE):
        children = np.arange(*tree.children[node : node + 2])
        assert [*tree.low[children], tree.high[node]] == [
            tree.low[node],
            *tree.high[children],
        ]
        members = tree.points[tree.low[node] : tree.high[node]]
        centres = tree.points[tree.low[children]]
        assert np.linalg.norm(members - members[0], axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        child_radius = 2 ** np.ceil(np.log2(tree.radius[node])) / 2
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert (
            tree.radius[children].max() <= child_radius * 1.001
            and distances.min() > child_radius * 0.999
        )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"),
    [(2, 0.999), (3, 0.95), (16, 0.95), (64, 0.9), (8, -0.2)],
)
def test_dual_tree_traversal_finds_each_similar_pair_once(
    monkeypatch, dimensions, min_cosine
):
    monkeypatch.setattr(cover_tree, "STEP_PAIRS", 500)
    left, right = np.split(
        normalize_vectors(generate_clustered_vectors(dimensions, 500, dimensions)), 2
    )
    left_tree = tree_of(left)
    right_tree = CoverTree.from_bytes(tree_of(right).to_bytes())
    assert collect_linked_pairs(left_tree, right_tree, min_cosine) == list(
        map(tuple, np.argwhere(left @ right.T >= min_cosine))
    )
    self_join_pairs = sorted(
        tuple(sorted(pair))
        for pair in collect_linked_pairs(left_tree, left_tree, min_cosine)
    )
    assert self_join_pairs == list(
        map(tuple, np.argwhere(np.triu(left @ left.T >= min_cosine, 1)))
    )


def test_covering_radii_prune_most_comparisons_in_low_dimensions(monkeypatch):
    comparison_counts = []
    original_unpruned = cover_tree._unpruned

    def count_comparisons(tree, nodes, other_tree, other_nodes, distance):
        comparison_counts.append(len(nodes) * len(other_nodes))
        return original_unpruned(tree, nodes, other_tree, other_nodes, distance)

    monkeypatch.setattr(cover_tree, "_unpruned", count_comparisons)
    left_tree, right_tree = map(
        tree_of,
        np.split(normalize_vectors(np.random.default_rng(0).normal(size=(4000, 3))), 2),
    )
    assert collect_linked_pairs(left_tree, right_tree, 0.9999)
    assert sum(comparison_counts) < 2000**2 / 20


def test_unclustered_vector_search_takes_few_steps_and_is_exact_at_threshold(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    steps = []
    original_unpruned = cover_tree._unpruned
    left, right = np.split(normalize_vectors(rng.normal(size=(4000, 64)) + 0.4), 2)
    # These pairs differ only in their first coordinate, with cosine similarity just above or below the threshold.
    first_coord = np.sqrt((1 - (0.95 + np.tile([1e-12, -1e-12], 20))) / 2)[:, None]
    other_coords = normalize_vectors(rng.normal(size=(40, 63))) * np.sqrt(
        1 - first_coord**2
    )
    left[:40], right[:40] = np.hstack([first_coord, other_coords]), np.hstack(
        [-first_coord, other_coords]
    )
    monkeypatch.setattr(
        cover_tree,
        "_unpruned",
        lambda *args: steps.append(1) or original_unpruned(*args),
    )
    assert collect_linked_pairs(tree_of(left), tree_of(right), 0.95) == [
        (row, row) for row in range(0, 40, 2)
    ]
    assert len(steps) < 40


def test_bundle_size_grows_with_tree_count_up_to_byte_limit():
    assert [
        num_trees // trees_per_bundle(num_trees, 1 << 20, cores=12)
        for num_trees in (90, 360)
    ] == [9, 9]
    assert trees_per_bundle(10**6, 1 << 20, cores=12) << 20 == BUNDLE_BYTES
    assert trees_per_bundle(10**6, 2 * BUNDLE_BYTES, cores=12) == 1


@pytest.fixture(scope="module")
def crowd():
    """Return ids, vectors and their similarity adjacency matrix. A third of the vectors are near-duplicates of one."""
    vectors = generate_clustered_vectors(1, 360, 6)
    vectors[:120] = vectors[0] + np.random.default_rng(2).normal(size=(120, 6)) * 0.01
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(360, dtype=bool)
    return (
        np.random.default_rng(3).permutation(np.arange(-60, 300)).tolist(),
        vectors,
        adjacency,
    )


def test_dedup_with_three_tree_tiers_matches_brute_force(spark, crowd):
    ids, vectors, adjacency = crowd
    components = reference_component_labels(ids, np.argwhere(adjacency))
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )
    assert to_multiset(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, zip(ids, vectors)), tree_size=14
        )
    ) == to_multiset(expected)


def test_class_pairs_and_members_cover_every_similar_pair(spark, crowd):
    ids, vectors, adjacency = crowd
    pairs_df, members_df = find_similar_pairs(
        make_embeddings_df(spark, zip(ids, vectors)), tree_size=100
    )
    class_by_id = dict(members_df.collect())
    expected = {
        (class_by_id[ids[i]], class_by_id[ids[j]]) for i, j in np.argwhere(adjacency)
    }
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in expected if pair[0] < pair[1]
    )


def test_invalid_vectors_have_no_matches_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (10, [3e38, 0.0]),
        (11, [1e-40]),
        (12, [2.0, 0.1, 0.0]),
        (12, [2.0, 0.1, 0.0]),
        (12, None),
        (13, [-1.0]),
    ]
    actual_df = find_near_duplicate_vectors(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors), *rows, (None, [1.0, 0.0])]
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 13)
    ]
    assert to_multiset(actual_df) == to_multiset(
        [*singletons, (10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
