"""Brute-force reference implementations of operators that SQL cannot express. Rows are objects with attributes."""

import ast
import math
import statistics
from functools import cache
from itertools import combinations

import numpy as np


def is_finite_vector(vector, length):
    return (
        vector is not None
        and len(vector) == length
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def distance(a, b):
    total = 0.0
    for x, y in zip(a, b):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def pareto_dominates(a, b):
    return all(x <= y for x, y in zip(a, b)) and any(x < y for x, y in zip(a, b))


def dominates(a, b):
    if a.violation < 0 or b.violation < 0:
        return b.violation < min(a.violation, 0)
    return pareto_dominates(a.objectives, b.objectives)


def ranks(rows):
    """Return each row's non-dominated sorting rank, keyed by ID."""
    ranked = []
    for row in sorted(rows, key=lambda row: (-min(row.violation, 0), row.objectives)):
        ranked.append(
            (
                row,
                1
                + max(
                    (rank for other, rank in ranked if dominates(other, row)),
                    default=-1,
                ),
            )
        )
    return {row.id: rank for row, rank in ranked}


def crowding(front):
    distances = {row.id: 0.0 for row in front}
    for axis in range(len(front[0].objectives)):
        ordered = sorted((row.objectives[axis], row.id) for row in front)
        span = ordered[-1][0] - ordered[0][0]
        for prev_entry, (_, row_id), next_entry in zip(
            ordered, ordered[1:], ordered[2:]
        ):
            distances[row_id] += (next_entry[0] - prev_entry[0]) / span if span else 0.0
        distances[ordered[0][1]] = distances[ordered[-1][1]] = math.inf
    return distances


def strength_fitness(rows):
    strength = {a.id: sum(dominates(a, b) for b in rows) for a in rows}
    fitness = {}
    for b in rows:
        nearest_distance = min(
            (distance(a.objectives, b.objectives) for a in rows if a is not b),
            default=math.inf,
        )
        fitness[b.id] = sum(strength[a.id] for a in rows if dominates(a, b)) + 1 / (
            nearest_distance + 2
        )
    return fitness


def indicator_terms(rows):
    """Return the contribution of each row ``a`` to the fitness of each row ``b``, keyed by ``(a.id, b.id)``."""
    bounds = [
        (min(values), max(values)) for values in zip(*(row.objectives for row in rows))
    ]
    scaled = {
        row.id: [
            (x - low) / (2 * (high - low) or 1)
            for x, (low, high) in zip(row.objectives, bounds)
        ]
        for row in rows
    }

    def hypervolume_difference(a, b):
        a, b = scaled[a.id], scaled[b.id]
        return sum(
            max(b[k] - a[k], 0) * math.prod(1 - x for x in a[:k] + b[k + 1 :])
            for k in range(len(a))
        )

    values = {
        (a.id, b.id): (
            -hypervolume_difference(a, b)
            if dominates(a, b)
            else hypervolume_difference(b, a)
        )
        for a in rows
        for b in rows
    }
    max_abs_value = max(map(abs, values.values())) or 1
    return {
        pair: math.exp(-value / (0.05 * max_abs_value))
        for pair, value in values.items()
    }


def indicator_fitness(rows, terms):
    return {
        b.id: math.fsum(terms[a.id, b.id] for a in rows if a is not b) for b in rows
    }


def select_by_indicator(rows, n_survivors):
    rows, terms = list(rows), indicator_terms(rows)
    while len(rows) > n_survivors:
        fitness = indicator_fitness(rows, terms)
        rows.remove(min(rows, key=lambda row: (-fitness[row.id], row.id)))
    return rows


def select_stepwise(rows, n_survivors):
    rows, rank_by_id = list(rows), ranks(rows)
    while len(rows) > n_survivors:
        worst_rank = max(rank_by_id[row.id] for row in rows)
        front = [row for row in rows if rank_by_id[row.id] == worst_rank]
        crowding_distances = crowding(front)
        rows.remove(min(front, key=lambda row: (crowding_distances[row.id], -row.id)))
    return rows


def select_by_strength(rows, n_survivors):
    fitness = strength_fitness(rows)
    non_dominated = [row for row in rows if fitness[row.id] < 1]
    if len(non_dominated) <= n_survivors:
        return sorted(rows, key=lambda row: (fitness[row.id], row.id))[:n_survivors]
    distances = {
        a.id: {b.id: distance(a.objectives, b.objectives) for b in non_dominated}
        for a in non_dominated
    }
    while len(non_dominated) > n_survivors:
        non_dominated.remove(
            min(
                non_dominated,
                key=lambda a: (
                    sorted(distances[a.id][b.id] for b in non_dominated),
                    a.id,
                ),
            )
        )
    return non_dominated


def select_diverse(rows, best, farthest):
    """Select the ``best`` fittest rows, then up to ``farthest`` more by farthest-point sampling.

    Return ``(row, distance to the nearest earlier selection)`` pairs in selection order. The distance is ``None``
    for rows selected by fitness.
    """
    fitness = strength_fitness(rows)
    rows = sorted(rows, key=lambda row: (fitness[row.id], row.id))
    selected = [(row, None) for row in rows[:best]]
    remaining = rows[best:]
    while remaining and len(selected) < best + farthest:
        candidates = [
            (
                row,
                min(distance(row.variables, other.variables) for other, _ in selected),
            )
            for row in remaining
        ]
        selected.append(
            min(candidates, key=lambda candidate: (-candidate[1], candidate[0].id))
        )
        remaining.remove(selected[-1][0])
    return selected


def build_epsilon_archive(rows):
    def is_near_duplicate(a, b):
        return (
            a is not None
            and is_finite_vector(a, len(a))
            and is_finite_vector(b, len(a))
            and distance(a, b) < 1e-10
        )

    archive = []
    for candidate in sorted(rows, key=lambda row: row.id):
        scaled_objectives = [x / 1.0075 for x in candidate.objectives]
        for member in list(archive):
            candidate_violation = min(candidate.violation, 0)
            member_violation = min(member.violation, 0)
            if candidate_violation > member_violation or (
                candidate_violation == member_violation
                and pareto_dominates(scaled_objectives, member.objectives)
            ):
                archive.remove(member)
            elif (
                candidate_violation < member_violation
                or pareto_dominates(member.objectives, scaled_objectives)
                or is_near_duplicate(candidate.variables, member.variables)
            ):
                break
        else:
            archive.append(candidate)
    return archive


def union_volume(points, ref_point):
    """Compute the hypervolume by slicing along the last axis. The result is exact for ``Fraction`` inputs."""
    points = sorted(
        {tuple(p) for p in points if all(x < c for x, c in zip(p, ref_point))},
        key=lambda p: p[-1],
    )
    if not points or len(ref_point) == 1:
        return ref_point[0] - points[0][0] if points else 0
    total, slice_front = 0, []
    for point, slice_end in zip(points, [p[-1] for p in points[1:]] + [ref_point[-1]]):
        if not any(pareto_dominates(other, point[:-1]) for other in slice_front):
            slice_front = [
                other
                for other in slice_front
                if not pareto_dominates(point[:-1], other)
            ] + [point[:-1]]
            area = union_volume(slice_front, ref_point[:-1])
        total += area * (slice_end - point[-1])
    return total


def exclusive_volume(point, others, ref_point):
    overlaps = [tuple(map(max, point, other)) for other in others]
    return union_volume([point], ref_point) - union_volume(overlaps, ref_point)


def assign_grid_cells(rows):
    """Return each row's grid cell index, keyed by ID."""
    bounds = [
        (min(values), max(values)) for values in zip(*(row.objectives for row in rows))
    ]
    return {
        row.id: sum(
            max(math.ceil(32 * (x - low) / (high - low)) - 1, 0) * 32**axis
            for axis, (x, (low, high)) in enumerate(zip(row.objectives, bounds))
            if high > low
        )
        for row in rows
    }


def interquartile_range(values):
    values, half = sorted(values), len(values) // 2
    return (
        statistics.median(values[-half:]) - statistics.median(values[:half])
        if half
        else 0.0
    )


@cache
def _count_orderings(m, n, u):
    if u < 0 or m == 0 or n == 0:
        return int(u == 0)
    return _count_orderings(m - 1, n, u - n) + _count_orderings(m, n - 1, u)


def rank_sum_test(a, b):
    """Return the Mann-Whitney U statistic and the two-sided p-value."""
    m, n, pooled = len(a), len(b), a + b
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    if len(set(pooled)) == 1:
        return u, 1.0
    if max(m, n) < 50 and len(set(pooled)) == m + n:
        tail_count = sum(
            _count_orderings(m, n, value) for value in range(int(min(u, m * n - u)) + 1)
        )
        return u, min(1.0, 2 * tail_count / math.comb(m + n, m))
    tie_correction = sum(
        pooled.count(value) ** 3 - pooled.count(value) for value in set(pooled)
    )
    stddev = math.sqrt(
        m * n / 12 * (m + n + 1 - tie_correction / ((m + n) * (m + n - 1)))
    )
    return u, 2 * statistics.NormalDist().cdf(
        -max(abs(u - m * n / 2) - 0.5, 0) / stddev
    )


def pairwise_tests(samples, higher_is_better):
    """Run a rank-sum test on each pair of algorithms in ``samples``, a mapping from algorithm to values.

    Yield both names, both sample sizes, the U statistic, the p-value and the verdict.
    """
    for (name_a, a), (name_b, b) in combinations(sorted(samples.items()), 2):
        u, p = rank_sum_test(a, b)
        median_improvement = (statistics.median(a) - statistics.median(b)) * (
            1 if higher_is_better else -1
        )
        yield name_a, name_b, len(a), len(b), u, p, (
            "none" if p > 0.05 else "better" if median_improvement >= 0 else "worse"
        )


def anchored_windows(readings, window_ms=300_000):
    """Yield (start, end, count, average) for each closed window of one segment's (time, speed) readings."""
    window = []
    for time, speed in sorted(readings):
        window.append((time, speed))
        if time >= window[0][0] + window_ms:
            total = sum(speed for _, speed in window)
            average = abs(total) // (len(window) - 1)
            yield window[0][0], time, len(window), average if total >= 0 else -average
            window = []


def evaluate_formula(formula, variables):
    """Evaluate a formula by walking its Python AST."""
    operators = {
        ast.Add: np.add,
        ast.Sub: np.subtract,
        ast.Mult: np.multiply,
        ast.Div: np.divide,
    }
    operators |= {ast.USub: np.negative, ast.UAdd: np.positive}

    def evaluate_node(node):
        match node:
            case ast.Constant():
                return float(node.value)
            case ast.Name():
                return variables[int(node.id[1:]) - 1]
            case ast.UnaryOp():
                return operators[type(node.op)](evaluate_node(node.operand))
            case ast.BinOp():
                return operators[type(node.op)](
                    evaluate_node(node.left), evaluate_node(node.right)
                )
        return getattr(np, node.func.id)(*map(evaluate_node, node.args))

    with np.errstate(all="ignore"):
        return float(evaluate_node(ast.parse(formula, mode="eval").body))
