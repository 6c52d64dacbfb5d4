"""Tests for cover tree invariants and embedding deduplication, checked against all-pairs cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from fadeout.functions.frames import create_report_df
from fadeout.llm import embedding_dedup
from fadeout.llm.cover_tree import CoverTree, dual_traversal
from fadeout.llm.embedding_dedup import cluster_embeddings, find_similar_pairs
from tests.llm.support import collect_multiset, connected_components


def make_clustered_vectors(seed, n_points, dims):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(dims).normal(size=(12, dims))
    noise = rng.normal(size=(n_points, dims)) * rng.choice(
        [1e-9, 0.02, 0.3, 2], (n_points, 1)
    )
    points = rng.choice(centres, n_points) + noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, digest string, id string"
    return create_report_df(
        spark, [(*row, "extra", "extra") for row in rows], schema
    ).repartition(3)


def test_levels_are_nested_and_radii_halve():
    tree = CoverTree.build(make_clustered_vectors(1, 1500, 4))

    def check_subtree(node, scale):
        children = range(
            tree.first_child[node], tree.first_child[node] + tree.n_children[node]
        )
        points = [
            point for child in children for point in check_subtree(child, scale / 2)
        ] or [tree.centre[node]]
        distances = np.linalg.norm(
            tree.points[points] - tree.points[tree.centre[node]], axis=1
        )
        assert (
            points[0] == tree.centre[node]
            and distances.max() - 1e-6 <= tree.radius[node] <= scale
        )
        return points

    order = check_subtree(0, 2)
    assert (
        sorted(order) == list(range(1500))
        and (tree.points_in_order() == tree.points[order]).all()
    )


@pytest.mark.parametrize(
    "dims, threshold", [(2, 0.999), (5, 0.9), (64, 0.9), (64, -0.1)]
)
def test_traversal_finds_each_pair_once(dims, threshold):
    left = make_clustered_vectors(1, 1200, dims)
    right = make_clustered_vectors(2, 700, dims)
    pair_counts = np.zeros((1200, 700), int)
    for left_indices, right_indices, _ in dual_traversal(
        CoverTree.build(left), CoverTree.build(right), threshold
    ):
        np.add.at(pair_counts, (left_indices, right_indices), 1)
    assert (pair_counts == (left @ right.T >= threshold)).all()


def test_serialised_tree_omits_points_and_round_trips():
    tree = CoverTree.build(make_clustered_vectors(1, 500, 64))
    restored = CoverTree.from_bytes(serialised := tree.to_bytes(), tree.points)
    assert len(serialised) < tree.points.nbytes / 4
    assert all(map(np.array_equal, vars(restored).values(), vars(tree).values()))


def test_distant_cell_pairs_are_pruned(spark):
    rows = [(2, i, [np.cos(i / 10), np.sin(i / 10)], 0.01) for i in range(40)]
    cells_df = create_report_df(
        spark, rows, "dims int, cell long, centre array<double>, radius double"
    )
    neighbours = Counter((a, b) for a in range(40) for b in (a, a + 1) if b < 40)
    assert (
        collect_multiset(
            embedding_dedup._candidate_cell_pairs(cells_df, 0.09), "a", "b"
        )
        == neighbours
    )


@pytest.mark.parametrize("cell_values", [160, embedding_dedup.CELL_VALUES])
def test_clusters_match_brute_force(spark, cell_values):
    vectors = make_clustered_vectors(3, 200, 16).tolist()
    vectors += [vectors[0]] * 60 + [[3 * x for x in vectors[1]], [1.0, 0.0], [1.0, 0.1]]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    rows = [
        *enumerate(vectors + invalid_vectors),
        (5, vectors[5]),
        (None, vectors[6]),
        (None, [0.0, 0.0, 1.0]),
    ]

    def is_linked(a, b):
        a, b = rows[a][1], rows[b][1]
        if a in invalid_vectors or b in invalid_vectors or len(a) != len(b):
            return False
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    ids = [vec_id for vec_id, _ in rows]
    expected = Counter(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id, _) in zip(
            ids, connected_components(ids, is_linked)
        )
    )
    assert (
        collect_multiset(
            cluster_embeddings(make_embeddings_df(spark, rows), 0.9, cell_values)
        )
        == expected
    )


def test_finds_pairs_at_threshold_with_extreme_magnitudes(spark):
    # The cosine similarity of the first two vectors is exactly 0.9.
    vectors = [
        [1e-200, 0.0, 0.0, 0.0],
        [9e200, 3e200, 3e200, 1e200],
        [9.0, -3.0, -3.0, -1.000001],
    ]
    pairs = find_similar_pairs(
        make_embeddings_df(spark, enumerate([*vectors, vectors[0]]))
    ).collect()
    assert pairs == [(0, 1, pytest.approx(0.9))]
