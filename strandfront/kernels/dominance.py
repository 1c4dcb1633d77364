"""Pareto dominance within one block of points. Every column is minimized."""

from bisect import bisect_right

import numpy as np

from strandfront.kernels.space import (
    POINTS_PER_BOX,
    MAX_BRUTE_FORCE_PAIRS,
    LeafBoxes,
    distinct_rows,
)

_CHUNK_SIZE = 4096


def weak_dominance_matrix(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry (i, j) is true if ``points[i] <= queries[j]`` in every column."""
    columns = np.ascontiguousarray(queries.T)
    result = points[:, None, 0] <= columns[0]
    for axis in range(1, points.shape[1]):
        result &= points[:, None, axis] <= columns[axis]
    return result


def dominance_matrix(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry (i, j) is true if ``points[i]`` dominates ``others[j]``."""
    return (
        weak_dominance_matrix(points, others) & ~weak_dominance_matrix(others, points).T
    )


def aggregate_dominators(
    queries: np.ndarray, points: np.ndarray, values: np.ndarray, agg_func: np.ufunc
) -> np.ndarray:
    """For each query, return the sum or maximum of ``values`` over its weakly dominating points, starting from 0."""
    result = np.zeros(len(queries), values.dtype)
    if len(points) * len(queries) <= MAX_BRUTE_FORCE_PAIRS:
        return _aggregate_brute_force(result, queries, points, values, agg_func)
    boxes = LeafBoxes(points)
    box_aggregates = np.array([agg_func.reduce(values[rows]) for rows in boxes.rows])
    for rows in (boxes if queries is points else LeafBoxes(queries)).rows:
        result[rows] = _aggregate_by_box(
            queries[rows], points, values, boxes, box_aggregates, agg_func
        )
    return result


def dominator_weight(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total weight of the rows that dominate each row."""
    unique_idx, inverse = distinct_rows(points)
    vectors = points[unique_idx]
    group_weights = sum_weights_by_group(inverse, weights)
    return (
        aggregate_dominators(vectors, vectors, group_weights, np.add) - group_weights
    )[inverse]


def sum_weights_by_group(group_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the exact sum of integer weights per group."""
    totals = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    np.add.at(totals, group_ids, weights)
    return totals


def undominated(points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-dominated rows."""
    rows = np.arange(len(points))
    if len(points) > POINTS_PER_BOX:
        # Prefilter with a few non-dominated sample points, which eliminates most rows before sorting.
        sample = points[:: len(points) // POINTS_PER_BOX + 1]
        rows = rows[
            ~dominance_matrix(sample[undominated(sample)][:32], points).any(axis=0)
        ]
    unique_idx, inverse = distinct_rows(points[rows])
    vectors = _drop_constant_columns(points[rows[unique_idx]])
    if vectors.shape[1] <= 2:
        last_column = vectors[:, -1]
        is_nondominated = (
            last_column < np.minimum.accumulate(np.append(np.inf, last_column))[:-1]
        )
    else:
        is_nondominated = (
            aggregate_dominators(
                vectors, vectors, np.ones(len(vectors), np.int32), np.add
            )
            == 1
        )
    mask = np.zeros(len(points), bool)
    mask[rows] = is_nondominated[inverse]
    return mask


def select_top_fronts(points: np.ndarray, n_fronts: int = 1) -> np.ndarray:
    """Return the row indices selected in ``n_fronts`` passes, each extracting one row per non-dominated vector."""
    selected = np.zeros(len(points), bool)
    for _ in range(n_fronts):
        remaining = np.flatnonzero(~selected)
        front = remaining[undominated(points[remaining])]
        selected[front[distinct_rows(points[front])[0]]] = True
    return np.flatnonzero(selected)


def front_ranks(points: np.ndarray, floors: np.ndarray | None = None) -> np.ndarray:
    """Return each row's Pareto rank: one more than its dominators' highest rank, and at least its floor (default 0)."""
    unique_idx, inverse = distinct_rows(points)
    vectors = _drop_constant_columns(points[unique_idx])
    if floors is None and vectors.shape[1] <= 2:
        return _sweep_fronts_2d(vectors[:, -1])[inverse]
    if floors is None and len(vectors) ** 2 <= MAX_BRUTE_FORCE_PAIRS:
        return _rank_fronts_iteratively(vectors)[inverse]
    floors = (
        np.zeros(len(unique_idx), np.int64) if floors is None else floors[unique_idx]
    )
    if vectors.shape[1] <= 2:
        return _sweep_ranks_2d(vectors[:, -1], floors)[inverse]
    # Boxes, and the rows within each box, are in topological order: dominators come first.
    boxes = LeafBoxes(vectors)
    depths = np.zeros(len(unique_idx), np.int64)
    box_max_depths = np.zeros(len(boxes.rows), np.int64)
    for box, rows in enumerate(boxes.rows):
        box_vectors = vectors[rows]
        ranks = np.maximum(
            floors[rows],
            _aggregate_by_box(
                box_vectors, vectors, depths, boxes, box_max_depths, np.maximum
            ),
        )
        dominates = np.triu(weak_dominance_matrix(box_vectors, box_vectors), 1)
        for row in np.flatnonzero(dominates.any(axis=1)):
            np.maximum(ranks, ranks[row] + 1, out=ranks, where=dominates[row])
        depths[rows], box_max_depths[box] = ranks + 1, ranks.max() + 1
    return depths[inverse] - 1


def _sweep_fronts_2d(ys: np.ndarray) -> np.ndarray:
    """Rank distinct, sorted 2D points by assigning each to the first front whose minimum y exceeds its own y."""
    front_minima, ranks = [], []
    for y in ys.tolist():
        ranks.append(rank := bisect_right(front_minima, y))
        if rank < len(front_minima):
            front_minima[rank] = y
        else:
            front_minima.append(y)
    return np.array(ranks, np.int64)


def _rank_fronts_iteratively(vectors: np.ndarray) -> np.ndarray:
    """Rank a small set of distinct points, moving those dominated by a remaining point to the next front."""
    dominates = weak_dominance_matrix(vectors, vectors)
    ranks = np.zeros(len(vectors), np.int64)
    np.fill_diagonal(dominates, False)
    remaining = dominates.any(axis=0)
    while remaining.any():
        ranks += remaining
        remaining = dominates[remaining].any(axis=0)
    return ranks


def _sweep_ranks_2d(ys: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Rank distinct, sorted 2D points in one sweep, tracking the highest rank so far as a step function of y."""
    breakpoints = [-np.inf]
    step_ranks = [-1]
    ranks = []
    for y, floor in zip(ys.tolist(), floors.tolist()):
        pos = bisect_right(breakpoints, y)
        rank = max(step_ranks[pos - 1] + 1, floor)
        superseded = slice(pos, bisect_right(step_ranks, rank, pos))
        breakpoints[superseded], step_ranks[superseded] = [y], [rank]
        ranks.append(rank)
    return np.array(ranks, np.int64)


def _drop_constant_columns(points: np.ndarray) -> np.ndarray:
    varies = (points != points[:1]).any(axis=0)
    return points[:, varies] if varies.any() else points[:, :1]


def _aggregate_by_box(
    queries: np.ndarray,
    points: np.ndarray,
    values: np.ndarray,
    boxes: LeafBoxes,
    box_aggregates: np.ndarray,
    agg_func: np.ufunc,
) -> np.ndarray:
    """Compute ``aggregate_dominators`` for queries that are close together.

    A box whose points all weakly dominate every query contributes its precomputed aggregate.
    """
    fully_dominates = (boxes.high <= queries.min(axis=0)).all(axis=1)
    may_dominate = (boxes.low <= queries.max(axis=0)).all(axis=1) & ~fully_dominates
    base = agg_func.reduce(box_aggregates[fully_dominates], initial=0)
    if agg_func is np.maximum:
        may_dominate &= box_aggregates > base
    candidates = boxes.members(np.flatnonzero(may_dominate))
    return _aggregate_brute_force(
        np.full(len(queries), base, values.dtype),
        queries,
        points[candidates],
        values[candidates],
        agg_func,
    )


def _aggregate_brute_force(
    result: np.ndarray,
    queries: np.ndarray,
    points: np.ndarray,
    values: np.ndarray,
    agg_func: np.ufunc,
) -> np.ndarray:
    for start in range(0, len(points), _CHUNK_SIZE):
        rows = slice(start, start + _CHUNK_SIZE)
        masked_values = values[rows, None] * weak_dominance_matrix(
            points[rows], queries
        )
        agg_func(
            result,
            agg_func.reduce(masked_values, axis=0, dtype=values.dtype),
            out=result,
        )
    return result
