"""Exact nearest-neighbour search within a single block of points."""

import numpy as np

from strandfront.kernels.space import (
    MAX_BRUTE_FORCE_PAIRS,
    Arrays,
    LeafBoxes,
    duplicate_ordinals,
    distinct_rows,
    row_slices,
)


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the query-to-point Euclidean distance matrix, summing squared differences in axis order."""
    total = np.zeros((len(queries), len(points)))
    with np.errstate(over="ignore"):
        for axis, column in enumerate(np.ascontiguousarray(points.T)):
            diff = queries[:, None, axis] - column
            total += np.square(diff, out=diff)
    return np.sqrt(total, out=total)


def box_distances(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return pairwise box distances. Even with rounding, they are lower bounds for the points in the boxes."""
    total = np.zeros((len(low), len(other_low)))
    with np.errstate(over="ignore"):
        for axis in range(low.shape[1]):
            gap_above, gap_below = (
                other_low[:, axis] - high[:, None, axis],
                low[:, None, axis] - other_high[:, axis],
            )
            total += np.maximum(np.maximum(gap_above, gap_below), 0) ** 2
    return np.sqrt(total)


def find_boxes_within_radius(
    queries: np.ndarray, radius: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Arrays:
    """Return the (query, box) index pairs where the box is within the query's radius."""
    query_bbox = queries.min(axis=0, keepdims=True), queries.max(axis=0, keepdims=True)
    candidate_boxes = np.flatnonzero(
        box_distances(*query_bbox, low, high)[0] <= radius.max()
    )
    query_idx, box_idx = np.nonzero(
        box_distances(queries, queries, low[candidate_boxes], high[candidate_boxes])
        <= radius[:, None]
    )
    return query_idx, candidate_boxes[box_idx]


def find_nearest_neighbors(
    queries: np.ndarray, points: np.ndarray, k: int, zeros_last: bool = False
) -> Arrays:
    """Return the indices and distances of each query's ``k`` nearest points, breaking ties by row index.

    ``k`` is capped at the number of points. With ``zeros_last``, points at distance 0 are ranked last.
    """
    k = min(k, len(points))
    if len(queries) * len(points) <= MAX_BRUTE_FORCE_PAIRS:
        return _nearest_brute_force(queries, points, k, zeros_last)
    eligible_rows = np.flatnonzero(duplicate_ordinals(points) < k)
    unique_rows, inverse = distinct_rows(queries)
    queries = queries[unique_rows]
    points = points[eligible_rows]
    boxes = LeafBoxes(points, compact=True)
    box_sizes = np.array([len(rows) for rows in boxes.rows])
    indices = np.empty((len(queries), k), np.intp)
    dists = np.empty((len(queries), k))
    for rows in LeafBoxes(queries, compact=True).rows:
        query_block = queries[rows]
        # Derive a search radius per query from the closest boxes; boxes outside it cannot hold a nearer point.
        center = np.median(query_block, axis=0, keepdims=True)
        closest_boxes = np.argsort(
            box_distances(center, center, boxes.low, boxes.high)[0]
        )
        closest_boxes = closest_boxes[
            : np.searchsorted(np.cumsum(box_sizes[closest_boxes]), 2 * k) + 1
        ]
        radius = search_radius(
            _nearest_brute_force(
                query_block, points[boxes.members(closest_boxes)], k, zeros_last
            )[1],
            zeros_last,
        )
        candidate_rows = boxes.members(
            np.unique(
                find_boxes_within_radius(query_block, radius, boxes.low, boxes.high)[1]
            )
        )
        local_indices, dists[rows] = _nearest_brute_force(
            query_block, points[candidate_rows], k, zeros_last
        )
        indices[rows] = eligible_rows[candidate_rows[local_indices]]
    return indices[inverse], dists[inverse]


def find_minimax_points(
    queries: np.ndarray, points: np.ndarray, gap_fn: np.ufunc
) -> Arrays:
    """Return each query's argmin and min over points of the largest per-axis ``gap_fn(point, query)``. Ties go to the first point."""
    indices = np.empty(len(queries), np.intp)
    values = np.empty(len(queries))
    for rows in row_slices(len(queries), len(points)):
        with np.errstate(all="ignore"):
            max_gap = gap_fn(points[:, 0], queries[rows, None, 0])
            for axis in range(1, points.shape[1]):
                np.maximum(
                    max_gap,
                    gap_fn(points[:, axis], queries[rows, None, axis]),
                    out=max_gap,
                )
        indices[rows], values[rows] = max_gap.argmin(axis=1), max_gap.min(axis=1)
    return indices, values


def search_radius(dists: np.ndarray, zeros_last: bool) -> np.ndarray:
    """Return the radius within which a point could still improve on each query's current neighbours."""
    kth_dist = dists[:, -1]
    return np.where(kth_dist > 0, kth_dist, np.inf) if zeros_last else kth_dist


def boundary_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each point's distance to the region boundary. Even with rounding, no outside point is closer."""
    with np.errstate(over="ignore"):
        return np.sqrt(np.square(np.minimum(points - low, high - points).min(axis=1)))


def knn_radius_bounds(
    points: np.ndarray,
    is_query: np.ndarray,
    threshold: np.ndarray,
    k: int,
    zeros_last: bool,
) -> np.ndarray:
    """Return an upper bound on the k-NN radius of each point in ``is_query``, or infinity if none is known.

    Use the diagonal of the point's box if it is below ``threshold``. Otherwise search the box, falling back to all points.
    """
    radius = np.full(len(points), np.inf)
    boxes = LeafBoxes(points, compact=True)
    for box, rows in enumerate(boxes.rows):
        if len(rows) <= 2 * k:
            continue
        if not zeros_last:
            radius[rows] = distances(boxes.low[[box]], boxes.high[[box]]).item()
        if len(unresolved := rows[is_query[rows] & (radius[rows] >= threshold[rows])]):
            radius[unresolved] = search_radius(
                find_nearest_neighbors(points[unresolved], points[rows], k, zeros_last)[
                    1
                ],
                zeros_last,
            )
    if len(points) >= k and len(
        unresolved := np.flatnonzero(is_query & np.isinf(radius))
    ):
        radius[unresolved] = search_radius(
            find_nearest_neighbors(points[unresolved], points, k, zeros_last)[1],
            zeros_last,
        )
    return radius


def _nearest_brute_force(
    queries: np.ndarray, points: np.ndarray, k: int, zeros_last: bool
) -> Arrays:
    indices = np.empty((len(queries), k), np.intp)
    dists = np.empty((len(queries), k))
    for rows in row_slices(len(queries), len(points)):
        dist_matrix = distances(queries[rows], points)
        keys = (
            np.where(
                dist_matrix > 0, np.minimum(dist_matrix, np.finfo(float).max), np.inf
            )
            if zeros_last
            else dist_matrix
        )
        indices[rows] = _argsort_smallest_k(keys, k)
        dists[rows] = np.take_along_axis(dist_matrix, indices[rows], axis=1)
    return indices, dists


def _argsort_smallest_k(keys: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` columns of a stable row-wise argsort without doing a full sort."""
    if k == 1:
        return keys.argmin(axis=1, keepdims=True)
    row, column = np.nonzero(keys <= np.partition(keys, k - 1, axis=1)[:, k - 1, None])
    sorted_columns = column[np.lexsort((keys[row, column], row))]
    return sorted_columns[
        np.searchsorted(row, np.arange(len(keys)))[:, None] + np.arange(k)
    ]
