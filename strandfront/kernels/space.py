"""Spatial partitioning of points, stored one per matrix row, into axis-aligned boxes."""

from collections.abc import Callable, Iterable

import numpy as np

POINTS_PER_BOX = 192
# Up to this many comparisons, brute force is cheaper than building a spatial index.
MAX_BRUTE_FORCE_PAIRS = 1 << 17
_CACHE_BLOCK_CELLS = 1 << 15

Arrays = tuple[np.ndarray, ...]
CondenseFn = Callable[[np.ndarray, np.ndarray], Arrays]


def row_slices(num_rows: int, num_columns: int) -> list[slice]:
    """Split the rows of a matrix into slices that fit in the CPU cache."""
    step = max(1, _CACHE_BLOCK_CELLS // num_columns)
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def distinct_rows(points: np.ndarray) -> Arrays:
    """Return the first row index of each distinct vector, in lexicographic order, and the inverse mapping."""
    order = np.lexsort(points.T[::-1])
    sorted_points = points[order]
    is_first = np.ones(len(points), bool)
    is_first[1:] = (sorted_points[1:] != sorted_points[:-1]).any(axis=1)
    inverse = np.empty(len(points), np.intp)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def duplicate_ordinals(points: np.ndarray) -> np.ndarray:
    """Return the number of earlier duplicates of each row."""
    group_ids = distinct_rows(points)[1]
    order = np.argsort(group_ids, kind="stable")
    ordinals = np.empty_like(group_ids)
    ordinals[order] = np.arange(len(group_ids)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return ordinals


def find_median_split(
    points: np.ndarray, axes: Iterable[int]
) -> tuple[int, float] | None:
    """Return the first of ``axes`` on which the points differ and a split value with about half of them below it."""
    for axis in axes:
        values = np.sort(points[:, axis])
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        if len(boundaries):
            return (
                axis,
                values[boundaries[np.abs(2 * boundaries - len(values)).argmin()]],
            )
    return None


class _Quantiles:
    """Per-axis quantile ranks of the points, stored as fixed-point binary fractions."""

    def __init__(self, points: np.ndarray):
        self.values = np.sort(points, axis=0).T
        self.steps = np.array(
            [
                (values.searchsorted(values) << 32) // len(points)
                for values in self.values
            ]
        )
        self.places = np.take_along_axis(
            self.steps, points.argsort(axis=0).argsort(axis=0).T, axis=1
        )

    def coarsest_cut(self, rows: np.ndarray) -> tuple[int, float] | None:
        """Return the axis and value of the coarsest dyadic quantile that splits the rows."""
        min_rank = self.places[:, rows].min(axis=1)
        max_rank = self.places[:, rows].max(axis=1)
        diff_bits = np.frexp(min_rank ^ max_rank)[1]
        axis = diff_bits.argmax()
        if not diff_bits[axis]:
            return None
        split_rank = max_rank[axis] >> diff_bits[axis] - 1 << diff_bits[axis] - 1
        return axis, self.values[axis, self.steps[axis].searchsorted(split_rank)]


class KdTree:
    """A k-d tree stored as arrays of nodes in preorder.

    Points below ``cut`` on ``axis`` go to the next node, the others to node ``link``. A leaf has axis
    -1, and its link indexes ``leaves``, which holds each leaf's row indices. Split axes are chosen round-robin,
    except that a ``compact`` tree always splits the widest. An ``aligned`` tree splits at global dyadic quantiles
    (halves, quarters and so on) rather than per-node medians, so neighbouring leaves share boundaries as in a grid.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int = POINTS_PER_BOX,
        compact: bool = False,
        aligned: bool = False,
    ):
        self.width = points.shape[1]
        quantiles = _Quantiles(points) if aligned else None
        self.leaves = []
        nodes = []
        stack = [(np.arange(len(points)), 0, None)]
        while stack:
            rows, next_axis, parent = stack.pop()
            if parent is not None:
                parent[2] = len(nodes)
            split = None
            if len(rows) > leaf_size and aligned:
                split = quantiles.coarsest_cut(rows)
            elif len(rows) > leaf_size:
                node_points = points[rows]
                axes = (
                    np.argsort(-np.ptp(node_points, axis=0))
                    if compact
                    else np.roll(np.arange(self.width), -next_axis)
                )
                split = find_median_split(node_points, axes)
            if split is None:
                nodes.append([-1, 0.0, len(self.leaves)])
                self.leaves.append(rows)
                continue
            axis, cut = split
            nodes.append([axis, cut, 0])
            is_left = points[rows, axis] < cut
            stack += [
                (rows[~is_left], axis + 1, nodes[-1]),
                (rows[is_left], axis + 1, None),
            ]
        self.axis, self.cut, self.link = map(np.array, zip(*nodes))

    def regions(self) -> Arrays:
        """Return the lower (inclusive) and upper (exclusive) bounds of each node's region."""
        high = np.full((len(self.axis), self.width), np.inf)
        low = -high
        for node in np.flatnonzero(self.axis >= 0):
            children = [node + 1, self.link[node]]
            low[children], high[children] = low[node], high[node]
            high[children[0], self.axis[node]] = low[children[1], self.axis[node]] = (
                self.cut[node]
            )
        return low, high


def locate(
    points: np.ndarray, axis: np.ndarray, cut: np.ndarray, link: np.ndarray
) -> np.ndarray:
    """Return each point's leaf index given the arrays of a ``KdTree``, or 0 if the arrays are empty."""
    node = np.zeros(len(points), np.int64)
    if len(axis) == 0:
        return node
    while len(rows := np.flatnonzero(axis[node] >= 0)):
        current = node[rows]
        node[rows] = np.where(
            points[rows, axis[current]] < cut[current], current + 1, link[current]
        )
    return link[node]


class LeafBoxes:
    """The leaves of a k-d tree and their minimum bounding boxes."""

    def __init__(self, points: np.ndarray, compact: bool = False):
        self.rows = KdTree(points, compact=compact).leaves
        self.low = np.array([points[rows].min(axis=0) for rows in self.rows])
        self.high = np.array([points[rows].max(axis=0) for rows in self.rows])

    def members(self, boxes: np.ndarray) -> np.ndarray:
        """Return the row indices in the given boxes, in ascending order."""
        return np.sort(
            np.concatenate([np.empty(0, np.intp), *(self.rows[box] for box in boxes)])
        )


def project_onto_regions(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    condense_fn: CondenseFn,
    skip: int | None = None,
) -> Arrays:
    """For every region except ``skip``, find the rows that could weakly dominate a point inside it.

    Clamping those rows to the region's lower corner preserves all comparisons inside the region, but
    makes most of them duplicates or dominated. ``condense_fn(rows, clamped_points)`` returns the rows that still
    need to be sent, plus any extra arrays. The result is each row's target region, followed by those arrays.
    """
    data_min = points.min(axis=0)
    data_max = points.max(axis=0)
    regions = np.flatnonzero(
        (data_min < high).all(axis=1) & (np.arange(len(low)) != skip)
    )
    lower_bounds = np.clip(low[regions], data_min, data_max)
    upper_bounds = np.where(high[regions] > data_max, np.inf, high[regions])
    # Distant regions share the same clipped bounds, so deduplicate the bounds and condense once per group.
    representatives, group_ids = distinct_rows(np.hstack([lower_bounds, upper_bounds]))
    results = [(regions[:0], *condense_fn(regions[:0], points[:0]))]
    for group_id, representative in enumerate(representatives):
        rows = np.flatnonzero((points < upper_bounds[representative]).all(axis=1))
        arrays = condense_fn(
            rows, np.maximum(points[rows], lower_bounds[representative])
        )
        target_regions = regions[group_ids == group_id]
        results.append(
            (
                np.repeat(target_regions, len(arrays[0])),
                *(np.tile(a, len(target_regions)) for a in arrays),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
