"""Test approximate and randomized queries against their error bounds and expected distributions."""

import math
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from strandfront.operators import generation, sampling
from strandfront.queries import designs, populations, sequences, trials
from strandfront.sources.tables import read_table
from tests import brute_force, expected
from tests.support import (
    assert_counts_near_expected,
    group_rows,
    collect_partition_invariant,
    table_rows,
)


def test_distinct_kmers_are_estimated_within_five_percent(spark, sample_tables):
    kmers_by_file = {}
    for (file_name,), rows in group_rows(
        table_rows(sample_tables, "fasta_lines"), "file_name"
    ).items():
        lines = [
            row.line
            for row in sorted(rows, key=lambda row: row.byte_offset)
            if not row.line.startswith(">")
        ]
        bases = re.sub("[^ACGTacgt]", "", "".join(lines)).upper()
        if len(bases) >= 21:
            kmers_by_file[file_name] = [
                bases[start : start + 21] for start in range(len(bases) - 20)
            ]
    rows = sequences.distinct_kmers_approx(spark, sample_tables).collect()
    assert {row.file_name: row.n_kmers for row in rows} == {
        file_name: len(kmers) for file_name, kmers in kmers_by_file.items()
    }
    for row in rows:
        assert row.distinct_in_file == pytest.approx(
            len(set(kmers_by_file[row.file_name])), rel=0.05, abs=5
        )
        assert row.distinct_overall == pytest.approx(
            len(set().union(*kmers_by_file.values())), rel=0.05
        )


def test_random_pairs_are_uniform(spark):
    members_df = spark.range(9001).selectExpr("id div 3 AS family", "id")
    rows = sampling.sample_pairs(members_df, ["family"], "id").collect()
    assert [row[1:] for row in rows if row.family == 3000] == [(0, 9000, 9000)]
    pair_counts = Counter(
        (row.id_a - 3 * row.family, row.id_b - 3 * row.family)
        for row in rows
        if row.family < 3000
    )
    assert_counts_near_expected(
        pair_counts, {(a, b): 1000 for a in range(3) for b in range(3) if a != b}
    )


def test_pair_sample_size_is_half_the_population_size(spark, awkward_tables):
    sampled_rows = collect_partition_invariant(
        spark, lambda: populations.random_pair_sample(spark, awkward_tables)
    )
    draws = group_rows(sampled_rows, "problem", "population_id")
    for key, rows in group_rows(
        table_rows(awkward_tables, "solutions"), "problem", "population_id"
    ).items():
        assert sorted(draw.draw_no for draw in draws[key]) == list(
            range(math.ceil(len(rows) / 2))
        )
        assert {solution_id for draw in draws[key] for solution_id in draw[3:]} <= {
            row.solution_id for row in rows
        }


def get_grid_cells_by_problem(tables_dir):
    trials_by_problem = group_rows(expected.usable(tables_dir, "trials"), "problem")
    return {
        key: brute_force.assign_grid_cells(rows)
        for key, rows in trials_by_problem.items()
    }


def test_cells_are_sampled_inversely_to_density(spark, awkward_tables):
    draws = group_rows(
        collect_partition_invariant(
            spark, lambda: trials.inverse_density_sample(spark, awkward_tables)
        ),
        "problem",
    )
    for key, cell_by_trial in get_grid_cells_by_problem(awkward_tables).items():
        cell_sizes = Counter(cell_by_trial.values())
        total_weight = sum(1 / size for size in cell_sizes.values())
        assert sorted(row.draw_no for row in draws[key]) == list(range(10_000))
        expected_counts = {
            (cell, size): 10_000 / size / total_weight
            for cell, size in cell_sizes.items()
        }
        assert_counts_near_expected(
            Counter((row.cell, row.n_trials) for row in draws[key]), expected_counts
        )


def test_trials_are_sampled_from_the_sparser_of_two_cells(spark, awkward_tables):
    draws = group_rows(
        collect_partition_invariant(
            spark, lambda: trials.sparse_cell_sample(spark, awkward_tables)
        ),
        "problem",
    )
    for key, cell_by_trial in get_grid_cells_by_problem(awkward_tables).items():
        cell_sizes = Counter(cell_by_trial.values())
        wins_by_size = {
            size: sum((size <= other) + (size < other) for other in cell_sizes.values())
            for size in cell_sizes.values()
        }
        expected_counts = {
            (trial, cell, cell_sizes[cell]): 10_000
            * wins_by_size[cell_sizes[cell]]
            / len(cell_sizes) ** 2
            / cell_sizes[cell]
            for trial, cell in cell_by_trial.items()
        }
        assert sorted(row.draw_no for row in draws[key]) == list(range(10_000))
        assert_counts_near_expected(
            Counter(row[2:] for row in draws[key]), expected_counts
        )


def create_candidate_slots_df(spark, problems, rows_per_problem):
    return spark.range(rows_per_problem * len(problems)).selectExpr(
        "id AS candidate_id",
        f"elt(int(id div {rows_per_problem}) + 1, {', '.join(map(repr, problems))}) AS problem",
        f"IF(id % {rows_per_problem} < 150, -1, id div 5) AS batch_id",
    )


def test_random_designs_are_uniform_in_every_encoding(spark, awkward_tables):
    slots_df = create_candidate_slots_df(
        spark, ["plane", "bare", "coded", "switches", "town", "unknown"], 1200
    )
    problems_df = read_table(spark, awkward_tables, "problems")
    designs_by_problem = group_rows(
        generation.random_designs(slots_df.repartition(3), problems_df).collect(),
        "problem",
    )
    assert {
        key: {tuple(value is not None for value in row[2:]) for row in rows}
        for (key,), rows in designs_by_problem.items()
    } == {
        "plane": {(True, False, False)},
        "bare": {(False, False, False)},
        "coded": {(False, True, False)},
        "switches": {(False, True, False)},
        "town": {(False, False, True)},
    }
    bin_counts = Counter(
        (int(4 * a), int(4 * (b + 5) / 10), int(4 * (c - 2)))
        for _, _, (a, b, c), *_ in designs_by_problem["plane",]
    )
    assert_counts_near_expected(
        bin_counts, dict.fromkeys(product(range(4), repeat=3), 1200 / 64)
    )
    for problem, length in [("coded", 60), ("switches", 70)]:
        bit_counts = Counter(
            pair for row in designs_by_problem[problem,] for pair in enumerate(row.bits)
        )
        assert_counts_near_expected(
            bit_counts, dict.fromkeys(product(range(length), "01"), 600)
        )
    tours = [tour for tour in product(range(4), repeat=4) if len(set(tour)) == 4]
    assert_counts_near_expected(
        Counter(tuple(row.tour) for row in designs_by_problem["town",]),
        dict.fromkeys(tours, 50),
    )


def test_random_designs_are_deterministic_per_seed(spark, awkward_tables):
    baseline, same_seed, other_seed = (
        sorted(designs.random_candidates(spark, awkward_tables, seed).collect())
        for seed in (1, 1, 2)
    )
    known_problems = {row.problem for row in table_rows(awkward_tables, "problems")}
    assert len(baseline) == sum(
        row.problem in known_problems
        for row in table_rows(awkward_tables, "candidates")
    )
    assert baseline == same_seed != other_seed


def test_stratified_designs_cover_strata_evenly(spark, awkward_tables):
    slots_df = create_candidate_slots_df(spark, ["plane", "bare", "town"], 2000)
    problems_df = read_table(spark, awkward_tables, "problems")
    rows = collect_partition_invariant(
        spark, lambda: generation.stratified_designs(slots_df, problems_df)
    )
    assert len(rows) == 2000

    def get_bin_indices(rows, n_bins):
        return (
            (
                (np.array([row.variables for row in rows]) - [0, -5, 2])
                / [1, 10, 1]
                * n_bins
            )
            .astype(int)
            .T
        )

    for batch in group_rows(rows, "batch_id").values():
        assert all(
            np.ptp(np.bincount(axis_bins, minlength=4)) <= 1
            for axis_bins in get_bin_indices(batch, 4)
        )
    for axis_bins in get_bin_indices(rows, 10):
        assert_counts_near_expected(Counter(axis_bins), dict.fromkeys(range(10), 200))
    for bins_a, bins_b in combinations(get_bin_indices(rows, 4), 2):
        assert_counts_near_expected(
            Counter(zip(bins_a, bins_b)),
            dict.fromkeys(product(range(4), repeat=2), 125),
        )


def test_random_search_approximates_pareto_front(spark, sample_tables):
    runs = group_rows(
        designs.random_search_front(spark, sample_tables).collect(), "run_no"
    )
    assert sorted(runs) == [(run_no,) for run_no in range(100)]
    assert len({rows[0].x1 for rows in runs.values()}) == 100
    t = np.linspace(3, 14, 111)[:, None]
    for rows in runs.values():
        _, _, x1, x2, f1, f2 = np.array(sorted(rows, key=lambda row: row.f1)).T
        assert np.allclose(
            [f1, f2], [2 + (x1 - 2) ** 2 + (x2 - 1) ** 2, 9 * x1 - (x2 - 1) ** 2]
        )
        assert ((x1**2 + x2**2 <= 225) & (3 * x2 - x1 >= 10)).all()
        assert (np.diff(f2) < 0).all()
        assert (
            ((f1 <= 22.25 + (t - 1) ** 2 + 5) & (f2 <= -22.5 - (t - 1) ** 2 + 5))
            .any(axis=1)
            .all()
        )


def test_evolution_approximates_pareto_front(spark, awkward_tables):
    runs = group_rows(designs.evolve_front(spark, awkward_tables).collect(), "batch_id")
    assert sorted(runs) == [(0,), (1,)]
    for rows in runs.values():
        rows.sort(key=lambda row: row.point_no)
        front = [(row.f1, row.f2) for row in rows]
        assert [row.point_no for row in rows] == list(range(len(rows))) and len(
            rows
        ) <= 100
        assert front == sorted(front) and not any(
            brute_force.pareto_dominates(a, b) for a in front for b in front
        )
        assert brute_force.union_volume(front, [1, 1]) >= 0.65
        for row in rows:
            g = 1 + 9 * sum(row.variables[1:]) / 29
            assert 0 <= min(row.variables) and max(row.variables) <= 1
            assert (row.f1, row.f2) == pytest.approx(
                (row.variables[0], g * (1 - math.sqrt(row.variables[0] / g)))
            )
