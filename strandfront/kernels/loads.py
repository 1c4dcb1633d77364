"""Fitness based on the hypervolume difference indicator, within one block of a population.

A row's *load* is the sum of the fitness terms it receives from all rows, including itself. Terms span 17 orders of
magnitude, so loads are stored in fixed point as two 64-bit digits. This makes sums independent of order, gives
duplicate rows exactly equal loads, and allows a term to be subtracted without rounding error.
"""

import math
from dataclasses import dataclass

import numpy as np

from strandfront.kernels.dominance import dominance_matrix
from strandfront.kernels.space import (
    MAX_BRUTE_FORCE_PAIRS,
    LeafBoxes,
    distinct_rows,
    row_slices,
)

# A difference of this fraction of the maximum changes a term by a factor of e, which keeps terms below 2^29.
INDICATOR_SCALE = 0.05
_TERM_BITS = 29
_FEWEST_WOKEN = 128


def scale_to_half_unit(objectives: np.ndarray) -> np.ndarray:
    """Min-max scale each objective to [0, 0.5]. Constant objectives map to 0."""
    # Halving first is exact, and prevents the range from overflowing for the largest doubles.
    halves = objectives / 2
    spans = np.ptp(halves, axis=0)
    return (halves - halves.min(axis=0)) / np.where(spans > 0, spans, 1) / 2


@dataclass(frozen=True)
class Rivals:
    """Population rows in columnar layout, for pairwise comparison.

    ``criteria`` determines dominance. For each objective, ``factors`` holds its value and the products of 1 - x over
    the preceding and the following objectives.
    """

    criteria: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, scaled: np.ndarray, criteria: np.ndarray) -> "Rivals":
        complement = 1 - scaled.T
        factors = [
            (x, complement[:axis].prod(axis=0), complement[axis + 1 :].prod(axis=0))
            for axis, x in enumerate(scaled.T)
        ]
        return cls(np.ascontiguousarray(criteria.T), np.array(factors))

    def __len__(self) -> int:
        return self.criteria.shape[1]

    def __getitem__(self, rows: slice | np.ndarray) -> "Rivals":
        if isinstance(rows, slice):
            return Rivals(self.criteria[:, rows], self.factors[:, :, rows])
        return Rivals(self.criteria.take(rows, axis=1), self.factors.take(rows, axis=2))

    def differences(self, others: "Rivals") -> np.ndarray:
        """Return the hypervolume difference for each row i of ``self`` and row j of ``others``.

        This is the negated volume covered only by i if i dominates j, and otherwise the volume covered only by j.
        """
        differences = _exclusive_hypervolume(
            others.factors[:, :, None, :], self.factors[:, :, :, None]
        )
        left = self.criteria[:, :, None]
        right = others.criteria[:, None, :]
        if (
            dominates := (left <= right).all(axis=0) & (left < right).any(axis=0)
        ).any():
            exclusive_volumes = _exclusive_hypervolume(
                self.factors[:, :, :, None], others.factors[:, :, None, :]
            )
            return np.where(dominates, -exclusive_volumes, differences)
        return differences

    def terms(self, others: "Rivals", max_difference: float) -> np.ndarray:
        """Return the term each row adds to the fitness of each row of ``others``.

        ``max_difference`` is the population's maximum absolute hypervolume difference.
        """
        return np.exp(
            self.differences(others) / (-INDICATOR_SCALE * (max_difference or 1.0))
        )


@dataclass(frozen=True)
class FitnessScale:
    """Fixed-point scaling parameters for a population's loads.

    ``largest`` is the maximum hypervolume difference. ``digit_bits`` is the width of each digit of a term:
    ``ROOM_BITS`` minus the bit length of the population size.
    """

    largest: float
    digit_bits: int

    ROOM_BITS = 61

    def loads(self, sources: Rivals, targets: Rivals) -> np.ndarray:
        """Sum the terms from all sources for each target, as two digits without carry propagation."""
        digits = np.zeros((2, len(targets)), np.int64)
        for rows in row_slices(len(sources), len(targets)):
            terms = sources[rows].terms(targets, self.largest) * 2.0 ** (
                self.digit_bits - _TERM_BITS
            )
            high = np.floor(terms)
            digits[0] += high.sum(axis=0, dtype=np.int64)
            digits[1] += ((terms - high) * 2.0**self.digit_bits).sum(
                axis=0, dtype=np.int64
            )
        return digits

    def carried(self, digits: np.ndarray) -> np.ndarray:
        """Propagate carries in place, so that loads can be compared lexicographically by their digits."""
        digits[0] += digits[1] >> self.digit_bits
        digits[1] &= (1 << self.digit_bits) - 1
        return digits


def population_fitness(criteria: np.ndarray, objectives: np.ndarray) -> np.ndarray:
    """Compute the fitness of every row of a complete population from its pairwise difference matrix."""
    rivals = Rivals.of(scale_to_half_unit(objectives), criteria)
    differences = np.vstack(
        [
            rivals[rows].differences(rivals)
            for rows in row_slices(len(rivals), len(rivals))
        ]
    )
    terms = np.exp(
        differences / (-INDICATOR_SCALE * (np.abs(differences).max() or 1.0))
    )
    np.fill_diagonal(terms, 0)
    return terms.sum(axis=0)


def max_hypervolume_difference(
    a: np.ndarray,
    a_criteria: np.ndarray,
    b: np.ndarray,
    b_criteria: np.ndarray,
    current_max: float = 0.0,
) -> float:
    """Return the maximum volume covered by a row of ``a`` but not by a row of ``b`` that does not dominate it.

    The result is at least ``current_max``. Over all pairs of a population, this is its maximum absolute difference.
    Box pairs are searched in descending order of ``hypervolume_difference_bounds`` until none can improve the result.
    """

    def brute_force_max(first: Rivals, second: Rivals) -> float:
        volumes = _exclusive_hypervolume(
            first.factors[:, :, :, None], second.factors[:, :, None, :]
        )
        return float(
            np.where(
                dominance_matrix(second.criteria.T, first.criteria.T).T, 0, volumes
            ).max()
        )

    if len(a) * len(b) <= MAX_BRUTE_FORCE_PAIRS:
        return max(
            current_max,
            brute_force_max(Rivals.of(a, a_criteria), Rivals.of(b, b_criteria)),
        )
    n_objectives = a.shape[1]
    left, right = (
        side[distinct_rows(side)[0]]
        for side in (np.hstack([a, a_criteria]), np.hstack([b, b_criteria]))
    )
    left_boxes = LeafBoxes(left)
    right_boxes = LeafBoxes(right)
    bounds = hypervolume_difference_bounds(
        left_boxes.low, right_boxes.low, right_boxes.high, n_objectives
    )
    left, right = (
        Rivals.of(side[:, :n_objectives], side[:, n_objectives:])
        for side in (left, right)
    )
    for i, j in zip(*np.unravel_index(np.argsort(-bounds, axis=None), bounds.shape)):
        if bounds[i, j] <= current_max:
            break
        current_max = max(
            current_max,
            brute_force_max(left[left_boxes.rows[i]], right[right_boxes.rows[j]]),
        )
    return current_max


def hypervolume_difference_bounds(
    corners: np.ndarray, low: np.ndarray, high: np.ndarray, n_objectives: int
) -> np.ndarray:
    """Return upper bounds on ``max_hypervolume_difference`` between rows at or above corner i and rows in box j.

    Each vector holds ``n_objectives`` scaled objectives followed by the criteria. The volume is accumulated axis by
    axis. Each step is increasing in the previous result and convex in the new coordinate, so its maximum always lies
    at one of the box's two edges.
    """
    bounds = np.zeros((len(corners), len(low)))
    for axis in range(n_objectives):
        coord, prefix_product = corners[:, axis, None], (1 - corners[:, :axis]).prod(
            axis=1, keepdims=True
        )
        edges = low[:, axis].clip(0, 0.5), high[:, axis].clip(0, 0.5)
        bounds = np.maximum(
            *(
                bounds * (1 - edge) + np.maximum(edge - coord, 0) * prefix_product
                for edge in edges
            )
        )
    return np.where(
        dominance_matrix(high[:, n_objectives:], corners[:, n_objectives:]).T,
        0,
        bounds * (1 + 1e-12),
    )


def remove_most_loaded(
    rivals: Rivals,
    loads: np.ndarray,
    scale: FitnessScale,
    surplus: int,
    budget: float = math.inf,
    bound: tuple[int, int] = (-1, 0),
    stand_in: int | None = None,
) -> np.ndarray:
    """Remove the row with the highest load ``surplus`` times, earliest first on ties, and return a survivor mask.

    Loads only decrease, so they are updated lazily: a row stays queued under its stale load until it could be the
    maximum, and is kept up to date from then on. After at least one removal, the loop also stops once ``budget``
    terms have been evaluated, when the highest load is at most ``bound``, or when the next row is ``stand_in``, the
    placeholder for rows outside the block.
    """
    queue = np.lexsort(-loads[::-1])
    loads = loads.copy()
    removed, retained = [], np.ones(len(rivals), bool)
    n_dequeued = 0
    active = queue[:0]
    needs_refill = True
    while len(removed) < surplus:
        active, batch_size = active[retained[active]], _FEWEST_WOKEN + len(active) // 8
        dequeued = queue[
            n_dequeued : n_dequeued + batch_size * (needs_refill or len(active) == 0)
        ]
        if len(dequeued):
            loads[:, dequeued] = scale.carried(
                loads[:, dequeued]
                - scale.loads(rivals[np.array(removed, int)], rivals[dequeued])
            )
        n_dequeued = n_dequeued + len(dequeued)
        budget = budget - len(dequeued) * len(removed)
        active = np.sort(np.append(active, dequeued))
        next_priority = (
            (*loads[:, queue[n_dequeued]], -queue[n_dequeued])
            if n_dequeued < len(queue)
            else (0,)
        )
        targets = rivals[active]
        active_loads = loads.take(active, axis=1)
        for _ in range(min(surplus - len(removed), batch_size)):
            highest = np.flatnonzero(active_loads[0] == active_loads[0].max())
            pos = highest[active_loads[1, highest].argmax()]
            row = active[pos]
            load = tuple(active_loads[:, pos])
            if needs_refill := (*load, -row) < next_priority:
                break
            if removed and (budget <= 0 or load <= bound or row == stand_in):
                return retained
            scale.carried(
                np.subtract(
                    active_loads,
                    scale.loads(rivals[row : row + 1], targets),
                    out=active_loads,
                )
            )
            removed.append(row)
            retained[row], active_loads[0, pos], budget = (
                False,
                -1,
                budget - len(active),
            )
        loads[:, active] = active_loads
    return retained


def indicator_survivors(
    criteria: np.ndarray, objectives: np.ndarray, keep: int
) -> np.ndarray:
    """Return a mask of the ``keep`` survivors of a complete population, repeatedly removing the highest-fitness row."""
    if len(objectives) <= keep:
        return np.ones(len(objectives), bool)
    scaled = scale_to_half_unit(objectives)
    rivals = Rivals.of(scaled, criteria)
    scale = FitnessScale(
        max_hypervolume_difference(scaled, criteria, scaled, criteria),
        FitnessScale.ROOM_BITS - len(scaled).bit_length(),
    )
    return remove_most_loaded(
        rivals, scale.carried(scale.loads(rivals, rivals)), scale, len(rivals) - keep
    )


def _exclusive_hypervolume(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the unit-cube volume dominated by ``a`` but not ``b``, summing one slab per objective of ``factors``."""
    total = 0
    for (a_value, prefix_product, _), (b_value, _, suffix_product) in zip(a, b):
        slab = np.maximum(b_value - a_value, 0)
        slab *= prefix_product
        slab *= suffix_product
        total = np.add(slab, total, out=slab)
    return total
