"""Sequential updates to a Pareto archive whose members are indexed by a bounding-box tree."""

from collections.abc import Callable

import numpy as np

from strandfront.kernels.neighbors import distances
from strandfront.kernels.space import KdTree

# A vectorized test of a few hundred boxes costs little more than testing one, so the tree has a high fan-out.
_LEAF_SLOTS, _CHILDREN, _MOST_ROOTS = 32, 32, 512
_NOBODY = np.iinfo(np.int64).max


class _ArchiveKdTree:
    """Spatial index in which each row has a k-d leaf slot that holds its row index while it is an archive member.

    Consecutive nodes of a level share a parent. Each entry of ``levels``, from the leaves up, holds the lower and
    upper corners of that level's nodes and the oldest member in each node's subtree.
    """

    def __init__(self, points: np.ndarray):
        leaves = KdTree(points, _LEAF_SLOTS).leaves
        leaves = [
            rows[start : start + _LEAF_SLOTS]
            for rows in leaves
            for start in range(0, len(rows), _LEAF_SLOTS)
        ]
        slots = np.array([np.resize(rows, _LEAF_SLOTS) for rows in leaves])
        self.leaf, self.slot = np.divmod(
            np.unique(slots, return_index=True)[1], _LEAF_SLOTS
        )
        self.points = points.T.take(slots, axis=1)
        self.members = np.full(slots.shape, _NOBODY)
        boxes = [np.array([self.points.min(axis=2), self.points.max(axis=2)])]
        while (n_nodes := boxes[-1].shape[2]) > _MOST_ROOTS:
            boxes[-1] = np.pad(
                boxes[-1], [(0, 0), (0, 0), (0, -n_nodes % _CHILDREN)], "edge"
            )
            low, high = boxes[-1].reshape(2, len(self.points), -1, _CHILDREN)
            boxes.append(np.array([low.min(axis=2), high.max(axis=2)]))
        self.levels = [
            (corners, np.full(corners.shape[2], _NOBODY)) for corners in boxes
        ]
        self.children = np.arange(0, len(slots), _CHILDREN)[:, None] + np.arange(
            _CHILDREN
        )

    def add(self, row: int) -> None:
        """Insert a row, which must be newer than all current members."""
        self.members[node := self.leaf[row], self.slot[row]] = row
        for _, oldest in self.levels:
            if oldest[node] < row:
                break
            oldest[node], node = row, node // _CHILDREN

    def remove(self, rows: np.ndarray) -> None:
        self.members[nodes := self.leaf[rows], self.slot[rows]] = _NOBODY
        child_oldest, fan_out = self.members, _LEAF_SLOTS
        for _, oldest in self.levels:
            oldest[nodes] = child_oldest.reshape(-1, fan_out)[nodes].min(axis=1)
            child_oldest = oldest
            fan_out = _CHILDREN
            nodes = nodes // _CHILDREN

    def among(
        self, predicate: Callable, before: int = _NOBODY
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots, and their points by axis, of matching leaves with a member older than ``before``.

        ``predicate(low, high)`` selects boxes by their corners. If it matches a box, it must also match every box
        that encloses it.
        """
        corners, oldest = self.levels[-1]
        nodes = (predicate(corners[0], corners[1]) & (oldest < before)).nonzero()[0]
        for corners, oldest in self.levels[-2::-1]:
            if len(nodes):
                nodes = self.children.take(nodes, axis=0).ravel()
                corners = corners.take(nodes, axis=2)
                nodes = nodes[
                    predicate(corners[0], corners[1]) & (oldest[nodes] < before)
                ]
        return self.members.take(nodes, axis=0).ravel(), self.points.take(
            nodes, axis=1
        ).reshape(len(self.points), -1)


def update_archive(
    is_member: np.ndarray,
    can_insert: np.ndarray,
    factor: float,
    duplicate_distance: float,
    violation: np.ndarray,
    objectives: np.ndarray,
    variables: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return a mask of the retained members and accepted candidates. Rows must be ordered oldest first.

    For each candidate, find the oldest member that rejects it, then evict the members older than that one which the
    candidate dominates. Both searches prune subtrees that cannot contain a match. ``lengths`` is the number of
    variables in each row, or negative if the variables are unknown.
    """
    scores = np.column_stack([violation, objectives])
    scaled_scores = np.column_stack([violation, objectives / factor])[:, :, None]
    maybe_duplicate = _flag_near_duplicate_candidates(
        variables, lengths >= 0, duplicate_distance
    )
    designs = np.column_stack(
        [lengths, np.where(maybe_duplicate[:, None], variables, 0)]
    )
    score_tree = _ArchiveKdTree(scores)
    design_tree = _ArchiveKdTree(designs)
    retained = np.ones(len(scores), bool)
    for row in range(len(scores)):
        if not is_member[row]:
            candidate = scaled_scores[row]
            members, member_scores = score_tree.among(
                lambda low, _: _wins(low, candidate)
            )
            rejected_by = members.min(
                where=_wins(member_scores, candidate), initial=_NOBODY
            )
            if maybe_duplicate[row]:
                neighbors = design_tree.among(
                    _make_proximity_predicate(
                        designs[row, :, None], duplicate_distance
                    ),
                    rejected_by,
                )[0]
                neighbors = neighbors[neighbors < rejected_by]
                is_duplicate = (
                    distances(designs[[row]], designs[neighbors])[0]
                    < duplicate_distance
                )
                rejected_by = neighbors.min(
                    where=is_duplicate & ~_wins(candidate, scores[neighbors].T),
                    initial=rejected_by,
                )
            members, member_scores = score_tree.among(
                lambda _, high: _wins(candidate, high), rejected_by
            )
            if len(
                evicted := members[
                    _wins(candidate, member_scores) & (members < rejected_by)
                ]
            ):
                score_tree.remove(evicted)
                design_tree.remove(evicted)
            retained[evicted], retained[row] = False, rejected_by == _NOBODY
        if is_member[row] or (retained[row] and can_insert[row]):
            score_tree.add(row)
            if maybe_duplicate[row]:
                design_tree.add(row)
    return retained


def _wins(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether ``a`` has a smaller constraint violation (row 0) than ``b``, or an equal one and dominates it."""
    smaller = a < b
    return smaller[0] | ((a <= b).all(axis=0) & smaller.any(axis=0))


def _make_proximity_predicate(point: np.ndarray, distance: float) -> Callable:
    return lambda low, high: (np.maximum(low - point, point - high) < distance).all(
        axis=0
    )


def _flag_near_duplicate_candidates(
    variables: np.ndarray, is_known: np.ndarray, distance: float
) -> np.ndarray:
    """Flag the known designs that, in every variable, are within ``distance`` of some other known design."""
    rows = np.flatnonzero(is_known)
    for column in variables.T:
        rows = rows[np.argsort(column[rows])]
        is_close = np.diff(column[rows], prepend=-np.inf, append=np.inf) < distance
        rows = rows[is_close[1:] | is_close[:-1]]
    return np.isin(np.arange(len(is_known)), rows)
