"""Compare the executor-side kernels with brute force, on inputs large enough to exercise their spatial indexes."""

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from strandfront.kernels import archive, dominance, loads, neighbors, space
from tests import brute_force
from tests.support import generate_points, points_to_rows

SHAPES = ["cloud", "grid", "surface", "diagonal", "copies"]

small_point_sets = (
    st.integers(1, 4)
    .flatmap(
        lambda width: st.lists(
            st.lists(st.integers(0, 6), min_size=width, max_size=width),
            min_size=1,
            max_size=25,
        )
    )
    .map(lambda rows: np.array(rows, float))
)
parametrize_shape = pytest.mark.parametrize("shape", SHAPES)
parametrize_width = pytest.mark.parametrize("width", [1, 2, 3, 5])
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@parametrize_shape
@parametrize_width
def test_dominance_matches_pairwise_matrix(shape, width):
    points = generate_points(shape, 1200, width)
    dominates = (points[:, None] <= points).all(axis=2) & (
        points[:, None] < points
    ).any(axis=2)
    weights = np.arange(len(points))
    ranks = dominance.front_ranks(points)
    assert (dominance.undominated(points) == ~dominates.any(axis=0)).all()
    assert (dominance.dominator_weight(points, weights) == weights @ dominates).all()
    assert (ranks == np.where(dominates, ranks[:, None], -1).max(axis=0) + 1).all()


@parametrize_shape
@parametrize_width
@pytest.mark.parametrize(
    "count, apart", [(1, False), (1, True), (20, False), (3, True)]
)
def test_nearest_neighbors_match_stable_sort(shape, width, count, apart):
    points = generate_points(shape, 900, width)
    distance_matrix = neighbors.distances(points, points)
    expected_indices = np.argsort(
        np.where((distance_matrix == 0) & apart, np.inf, distance_matrix),
        axis=1,
        kind="stable",
    )[:, :count]
    indices, distances = neighbors.find_nearest_neighbors(points, points, count, apart)
    assert (indices == expected_indices).all()
    assert (
        distances == np.take_along_axis(distance_matrix, expected_indices, axis=1)
    ).all()


@parametrize_shape
def test_kd_tree_leaf_regions_contain_their_assigned_points(shape):
    tree = space.KdTree(generate_points(shape, 300, 3), leaf_size=20)
    points = generate_points(shape, 1000, 3, seed=1)
    low, high = (corner[tree.axis < 0] for corner in tree.regions())
    leaves = space.locate(points, tree.axis, tree.cut, tree.link)
    assert ((low[leaves] <= points) & (points < high[leaves])).all()


@pytest.mark.parametrize("shape", ["cloud", "surface", "diagonal", "copies"])
@pytest.mark.parametrize("woken", [1, 7, 128])
def test_indicator_selection_avoids_catastrophic_cancellation(
    shape, woken, monkeypatch
):
    monkeypatch.setattr(loads, "_FEWEST_WOKEN", woken)
    points = generate_points(shape, 90, 2)
    selected_indices = np.flatnonzero(loads.indicator_survivors(points, points, 4))
    assert selected_indices.tolist() == [
        row.id for row in brute_force.select_by_indicator(points_to_rows(points), 4)
    ]


@parametrize_shape
@parametrize_width
@pytest.mark.parametrize("infeasible", [0, 0.3])
def test_branch_and_bound_finds_max_hypervolume_difference(shape, width, infeasible):
    rng = np.random.default_rng(1)
    scaled = loads.scale_to_half_unit(generate_points(shape, 1000, width))
    violations = (rng.random((1000, 1)) < infeasible) * rng.integers(1, 4, (1000, 1))
    criteria = np.hstack([np.where(violations, 9.0, scaled), violations])
    candidates = loads.Rivals.of(scaled, criteria)
    assert (
        loads.max_hypervolume_difference(scaled, criteria, scaled, criteria)
        == np.abs(candidates.differences(candidates)).max()
    )


@parametrize_shape
@pytest.mark.parametrize("width", [1, 2, 4])
@pytest.mark.parametrize(
    "tree",
    [{}, {"_LEAF_SLOTS": 4, "_CHILDREN": 3, "_MOST_ROOTS": 2}],
    ids=["flat", "deep"],
)
def test_tree_indexed_archive_matches_sequential_archive(
    shape, width, tree, monkeypatch
):
    for name, size in tree.items():
        monkeypatch.setattr(archive, name, size)
    rng = np.random.default_rng(2)
    objectives = generate_points(shape, 700, width)
    violations = rng.integers(0, 3, 700) * (np.arange(700) % 150 < 40) + (
        np.arange(700) < 60
    )
    variables = rng.integers(0, 400, (700, 1)) + rng.integers(0, 4, (700, 2)) * 4e-11
    lengths = np.where(rng.random(700) < 0.1, -1, 2)
    rows = points_to_rows(objectives)
    for row in rows:
        row.violation, row.variables = -violations[row.id], (
            list(variables[row.id]) if lengths[row.id] > 0 else None
        )
    keep_mask = archive.update_archive(
        lengths > 2,
        lengths < 3,
        1.0075,
        1e-10,
        violations,
        objectives,
        variables,
        lengths,
    )
    assert np.flatnonzero(keep_mask).tolist() == [
        row.id for row in brute_force.build_epsilon_archive(rows)
    ]


def test_archive_insert_needs_few_comparisons_on_large_front(monkeypatch):
    original_wins = archive._wins
    comparison_counts = []
    num_points = 20_000

    def wins_spy(a, b):
        comparison_counts.append(max(a.shape[1], b.shape[1]))
        return original_wins(a, b)

    monkeypatch.setattr(archive, "_wins", wins_spy)
    front = np.outer(np.random.default_rng(0).permutation(num_points), [1.0, -1.0])
    zeros = np.zeros(num_points)
    assert archive.update_archive(
        zeros > 0, zeros == 0, 1.0, 1e-10, zeros, front, front, np.full(num_points, 2)
    ).all()
    # Each insert takes two tree traversals (32 roots, 32 children, 32 slots) instead of two scans of all 1,024 leaves.
    assert sum(comparison_counts) < 2 * (3 * 32 + 8) * num_points
