"""Expected results for exact queries with no SQL equivalent, computed by brute force from a directory of tables."""

import math
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from types import SimpleNamespace

from strandfront.queries.studies_sql import FRONT_FILES_LOAD
from tests import brute_force
from tests.brute_force import distance, is_finite_vector
from tests.support import group_rows, run_sql, table_rows

RUN = ("algorithm", "problem", "run_no")


def usable(data_dir, table, with_variables=False):
    """Return a table's valid rows, deduplicated and sorted by the first column, which is also exposed as ``id``."""
    problems = {row.problem: row for row in table_rows(data_dir, "problems")}
    rows_by_id = {}
    for row in table_rows(data_dir, table):
        if (
            (problem := problems.get(row.problem))
            and is_finite_vector(row.objectives, problem.n_objectives)
            and is_finite_vector([getattr(row, "violation", 0)], 1)
            and (
                not with_variables
                or is_finite_vector(row.variables, problem.n_variables)
            )
        ):
            row_id = next(iter(vars(row).values()))
            rows_by_id[row_id] = SimpleNamespace(id=row_id, **vars(row))
    return [rows_by_id[row_id] for row_id in sorted(rows_by_id)]


def _load_populations(data_dir, with_variables=False):
    return group_rows(
        usable(data_dir, "solutions", with_variables), "problem", "population_id"
    ).items()


def trial_ranks(data_dir):
    for key, rows in group_rows(usable(data_dir, "trials"), "problem").items():
        yield from (
            (row_id, *key, rank) for row_id, rank in brute_force.ranks(rows).items()
        )


def grid_archive(data_dir):
    for key, rows in group_rows(usable(data_dir, "trials"), "problem").items():
        front = [b for b in rows if not any(brute_force.dominates(a, b) for a in rows)]
        cells = brute_force.assign_grid_cells(
            list({tuple(row.objectives): row for row in reversed(front)}.values())
        )
        while len(cells) > 100:
            cell_sizes = Counter(cells.values())
            del cells[
                min(
                    cells,
                    key=lambda row_id: (
                        -cell_sizes[cells[row_id]],
                        cells[row_id],
                        row_id,
                    ),
                )
            ]
        yield from ((row_id, *key, cell) for row_id, cell in cells.items())


def best_worst_by_order(data_dir):
    for key, rows in _load_populations(data_dir):
        dominated_ids = {
            a.id: [b.id for b in rows if brute_force.dominates(a, b)] for a in rows
        }
        fitness = brute_force.strength_fitness(rows)
        crowding = defaultdict(
            float, brute_force.crowding([row for row in rows if fitness[row.id] < 1])
        )
        sort_keys = defaultdict(dict)
        for row in rows:
            net_strength = sum(
                len(dominated_ids[other]) for other in dominated_ids[row.id]
            ) - math.floor(fitness[row.id])
            distances = (
                distance(row.objectives, other.objectives)
                for other in rows
                if other is not row
            )
            sort_keys["objective"][row.id] = row.objectives[0]
            sort_keys["violated_count"][row.id] = row.violation < 0
            sort_keys["crowding"][row.id] = -crowding[row.id]
            sort_keys["fitness"][row.id] = fitness[row.id]
            sort_keys["fitness_crowding"][row.id] = fitness[row.id], -crowding[row.id]
            sort_keys["net_strength"][row.id] = (
                (0, -crowding[row.id]) if fitness[row.id] < 1 else (1, -net_strength)
            )
            sort_keys["distance"][row.id] = min(distances, default=0)
        yield from (
            (*key, name, min(by_id, key=by_id.get), max(by_id, key=by_id.get))
            for name, by_id in sort_keys.items()
        )


def indicator_fitness(data_dir):
    for key, rows in _load_populations(data_dir):
        fitness = brute_force.indicator_fitness(rows, brute_force.indicator_terms(rows))
        yield from ((row_id, *key, value) for row_id, value in fitness.items())


def select_indicator_fitness(data_dir):
    for key, rows in _load_populations(data_dir):
        yield from (
            (row.id, *key) for row in brute_force.select_by_indicator(rows, 100)
        )


def select_stepwise_crowding(data_dir):
    for key, rows in _load_populations(data_dir):
        ranks = brute_force.ranks(rows)
        yield from (
            (row.id, *key, ranks[row.id])
            for row in brute_force.select_stepwise(rows, 100)
        )


def select_environmental(data_dir):
    for key, rows in _load_populations(data_dir):
        ranks = brute_force.ranks(rows)
        yield from (
            (row.id, *key, ranks[row.id] == 0)
            for row in brute_force.select_by_strength(rows, 100)
        )


def select_diverse_subset(data_dir):
    for key, rows in _load_populations(data_dir, with_variables=True):
        for position, (row, separation) in enumerate(
            brute_force.select_diverse(rows, 10, 10), 1
        ):
            yield row.id, *key, position, separation


def epsilon_archive(data_dir):
    for key, rows in _load_populations(data_dir):
        yield from ((row.id, *key) for row in brute_force.build_epsilon_archive(rows))


def _exclusive_volumes(rows):
    """Yield the id, rank and exact exclusive hypervolume of each row in a population."""
    ranks = brute_force.ranks(rows)
    reference_point = [
        Fraction(max(values) + 100) for values in zip(*(row.objectives for row in rows))
    ]
    exact_points = {row.id: [Fraction(x) for x in row.objectives] for row in rows}
    for row_id, point in exact_points.items():
        others = [
            exact_points[other]
            for other in exact_points
            if other != row_id and ranks[other] == ranks[row_id]
        ]
        yield row_id, ranks[row_id], brute_force.exclusive_volume(
            point, others, reference_point
        )


def hypervolume_contributions(data_dir):
    for key, rows in _load_populations(data_dir):
        box_volume = math.prod(
            max(values) - min(values)
            for values in zip(*(row.objectives for row in rows))
        )
        for row_id, rank, volume in _exclusive_volumes(rows):
            yield row_id, *key, rank, float(volume) / box_volume if box_volume else None


def drop_worst_contributor(data_dir):
    for key, rows in _load_populations(data_dir):
        volumes = list(_exclusive_volumes(rows))
        row_id, rank, _ = min(
            volumes, key=lambda entry: (-entry[1], entry[2], -entry[0])
        )
        yield *key, row_id, rank, sum(entry[1] == rank for entry in volumes)


class ReferenceFrontOracle:
    def __init__(self, data_dir):
        rows = group_rows(usable(data_dir, "reference_points"), "problem")
        self.points = {
            problem: [row.objectives for row in points]
            for (problem,), points in rows.items()
        }

    def scaled(self, problem, points):
        """Min-max normalize points to the problem's reference front, or return None if it is missing or degenerate."""
        bounds = [
            (min(values), max(values)) for values in zip(*self.points.get(problem, []))
        ]
        if bounds and all(low < high for low, high in bounds):
            return [
                [(x - low) / (high - low) for x, (low, high) in zip(point, bounds)]
                for point in points
            ]

    def hypervolume(self, problem, points):
        if scaled := self.scaled(problem, points):
            return float(
                brute_force.union_volume(
                    [[max(x, 0) for x in p] for p in scaled], [1] * len(scaled[0])
                )
            )


def _load_saved_fronts(data_dir):
    """Yield each run with its fronts, keyed by evaluation count."""
    for run, rows in group_rows(usable(data_dir, "front_points"), *RUN).items():
        fronts = group_rows(rows, "evaluations")
        yield run, {
            evaluations: [row.objectives for row in front]
            for (evaluations,), front in fronts.items()
        }


def front_hypervolume(data_dir):
    reference = ReferenceFrontOracle(data_dir)
    for run, fronts in _load_saved_fronts(data_dir):
        for evaluations, points in fronts.items():
            if (volume := reference.hypervolume(run[1], points)) is not None:
                yield *run, evaluations, len(points), volume


def evaluations_to_target(data_dir):
    reference = ReferenceFrontOracle(data_dir)
    targets = {
        problem: reference.hypervolume(problem, points)
        for problem, points in reference.points.items()
    }
    for run, fronts in _load_saved_fronts(data_dir):
        if (target := targets.get(run[1])) is not None:
            volumes = {
                evaluations: reference.hypervolume(run[1], points)
                for evaluations, points in fronts.items()
            }
            min_evaluations = min(
                (
                    evaluations
                    for evaluations, volume in volumes.items()
                    if volume >= 0.98 * target
                ),
                default=0,
            )
            yield *run, len(fronts), target, max(volumes.values()), min_evaluations


def compute_indicators(reference, problem, points):
    def generational_distance(points, others):
        return math.sqrt(
            sum(min(distance(a, b) for b in others) ** 2 for a in points)
        ) / len(points)

    def spread(points, others):
        extremes_distance = distance(min(points), min(others)) + distance(
            max(points), max(others)
        )
        gaps = list(map(distance, sorted(points), sorted(points)[1:]))
        mean = sum(gaps) / max(len(gaps), 1)
        return (
            (extremes_distance + sum(abs(gap - mean) for gap in gaps))
            / (extremes_distance + sum(gaps))
            if gaps
            else 1.0
        )

    reference_points = reference.points.get(problem, [])
    epsilon = max(
        (
            min(max(x - y for x, y in zip(a, r)) for a in points)
            for r in reference_points
        ),
        default=None,
    )
    if not (front := reference.scaled(problem, points)):
        return None, None, None, None, epsilon
    target = reference.scaled(problem, reference_points)
    volume = reference.hypervolume(problem, points)
    return (
        volume,
        generational_distance(front, target),
        generational_distance(target, front),
        spread(front, target),
        epsilon,
    )


def study_run_indicators(data_dir):
    reference = ReferenceFrontOracle(data_dir)
    for run, fronts in _load_saved_fronts(data_dir):
        yield *run, *compute_indicators(reference, run[1], fronts[max(fronts)])


def archived_run_indicators(data_dir):
    reference = ReferenceFrontOracle(data_dir)
    columns = "file_path, study, algorithm, problem, run_no, list(objectives)"
    for *front_key, points in run_sql(
        data_dir, f"SELECT {columns} FROM ({FRONT_FILES_LOAD}) GROUP BY ALL"
    )[1]:
        yield *front_key, *compute_indicators(reference, front_key[3], points)


def study_algorithm_ranking(data_dir):
    reference = ReferenceFrontOracle(data_dir)
    volumes = defaultdict(lambda: defaultdict(list))
    for (algorithm, problem, _), fronts in _load_saved_fronts(data_dir):
        if (volume := reference.hypervolume(problem, fronts[max(fronts)])) is not None:
            volumes[problem][algorithm].append(volume)
    for problem, samples in volumes.items():
        entries = sorted(
            (
                -statistics.median(values),
                brute_force.interquartile_range(values),
                algorithm,
                len(values),
            )
            for algorithm, values in samples.items()
        )
        for rank, (neg_median, iqr, algorithm, n_runs) in enumerate(entries, 1):
            yield problem, algorithm, n_runs, -neg_median, iqr, rank


def indicator_values(data_dir):
    """Yield (study, algorithm, problem, indicator, value) for each valid line."""
    for row in table_rows(data_dir, "study_lines"):
        path_match = re.fullmatch(
            "([^/]+)/data/([^/]+)/([^/]+)/(HV|SPREAD|EPSILON|GD|IGD)", row.file_path
        )
        if path_match and re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", row.line, re.ASCII
        ):
            if math.isfinite(float(row.line)):
                yield *path_match.groups(), float(row.line)


def study_rank_sum_tests(data_dir):
    groups = defaultdict(lambda: defaultdict(list))
    for study, algorithm, problem, indicator, value in indicator_values(data_dir):
        groups[study, problem, indicator][algorithm].append(value)
    for key, samples in groups.items():
        yield from (
            (*key, *result)
            for result in brute_force.pairwise_tests(samples, key[2] == "HV")
        )


def study_win_counts(data_dir):
    verdict_counts = defaultdict(lambda: [0, 0, 0])
    for study, _, indicator, a, b, *_, verdict in study_rank_sum_tests(data_dir):
        verdict_counts[study, indicator, a][
            ["better", "worse", "none"].index(verdict)
        ] += 1
        verdict_counts[study, indicator, b][
            ["worse", "better", "none"].index(verdict)
        ] += 1
    return [(*key, *counts) for key, counts in verdict_counts.items()]


def score_by_formulas(data_dir):
    formulas = {row.problem: row for row in table_rows(data_dir, "problem_formulas")}
    problems = {
        row.problem: row
        for row in table_rows(data_dir, "problems")
        if row.lower_limits and row.upper_limits
    }
    for source_table in ("candidates", "solutions"):
        for row in table_rows(data_dir, source_table):
            if row.problem not in formulas.keys() & problems.keys():
                continue
            problem, formula_row, x = (
                problems[row.problem],
                formulas[row.problem],
                row.variables,
            )
            bounds = list(zip(problem.lower_limits, problem.upper_limits))
            if source_table == "candidates" and problem.encoding == "binary_real":
                if len(row.bits or "") != 30 * len(bounds) or set(row.bits) - set("01"):
                    continue
                codes = (
                    int(row.bits[offset : offset + 30][::-1], 2)
                    for offset in range(0, len(row.bits), 30)
                )
                x = [
                    low + code * (high - low) / (2**30 - 1)
                    for code, (low, high) in zip(codes, bounds)
                ]
            elif not (
                is_finite_vector(x, len(bounds))
                and all(a <= v <= b for v, (a, b) in zip(x, bounds))
            ):
                continue
            objectives = [
                brute_force.evaluate_formula(formula, x)
                for formula in formula_row.objective_formulas
            ]
            violations = [
                value
                for formula in formula_row.constraint_formulas
                if (value := brute_force.evaluate_formula(formula, x)) < 0
            ]
            yield source_table, getattr(
                row, f"{source_table[:-1]}_id"
            ), row.problem, x, objectives, len(violations), sum(violations, 0.0)
