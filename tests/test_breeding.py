"""Tests for tournament selection, crossover and mutation on DataFrames."""

from collections import Counter

import numpy as np

from strandfront.operators import breeding
from strandfront.queries import designs, populations
from strandfront.sources.tables import read_table
from tests import expected
from tests.support import (
    assert_counts_near_expected,
    group_rows,
    collect_partition_invariant,
    table_rows,
)


def make_parent_pairs(spark, num_pairs, design_expr):
    """Create groups of two rows in which the row with the even id ranks better."""
    return spark.range(2 * num_pairs).selectExpr(
        "'plane' AS problem", "id div 2 AS family", "id", design_expr
    )


def test_tournament_selection_favours_better_rows(spark):
    population_df = spark.range(4000).selectExpr(
        "id div 4 AS family", "id", "-id AS cost", "id % 4 AS design"
    )
    parent_pairs = breeding.select_parents(
        population_df, ["family"], "id", "design", ["cost"], seed=0
    ).collect()
    probabilities = [1 / 16, 3 / 16, 5 / 16, 7 / 16]
    expected_counts = {
        (a, b): 4000 * probabilities[a] * probabilities[b]
        for a in range(4)
        for b in range(4)
    }
    assert_counts_near_expected(
        Counter((row.mother, row.father) for row in parent_pairs), expected_counts
    )
    assert all(
        row.mother_id // 4 == row.father_id // 4 == row.family for row in parent_pairs
    )


def test_real_valued_children_stay_near_a_parent_and_within_bounds(
    spark, awkward_tables
):
    parents_df = make_parent_pairs(
        spark,
        2000,
        "IF(id % 2 = 0, array(0D, -2D, 2.25D), array(1D, 2D, 2.75D)) AS variables",
    )
    problems_df = read_table(spark, awkward_tables, "problems")
    children = breeding.breed_reals(
        parents_df, problems_df, ["problem", "family"], "id", []
    ).collect()
    values = np.array([row.variables for row in children])
    assert ((values >= [0, -5, 2]) & (values <= [1, 5, 3])).all()
    mother_genes, father_genes = (
        np.array([(row.mother_id, row.father_id) for row in children]).T % 2 * 4 - 2
    )
    child_genes = values[:, 1]
    same_parent = mother_genes == father_genes
    assert_counts_near_expected(
        {"mutated": (child_genes != mother_genes)[same_parent].sum()},
        {"mutated": same_parent.sum() / 3},
    )
    assert_counts_near_expected(
        {"crossed": (child_genes * father_genes > 0)[~same_parent].sum()},
        {"crossed": (~same_parent).sum() * 0.9 / 4},
    )


def test_bit_strings_get_single_point_crossover_and_one_flip_on_average(spark):
    children_df = breeding.breed_bits(
        make_parent_pairs(spark, 1000, "repeat(string(id % 2), 200) AS bits"),
        ["family"],
        "id",
        [],
    )
    num_flips, num_mixed = 0, 0
    for row in children_df.collect():
        assert len(row.bits) == 200 and set(row.bits) <= set("01")
        bits = np.array(list(row.bits), int)
        mother_mismatches, father_mismatches = (
            np.append(0, np.cumsum(bits != parent_id % 2)) for parent_id in row[2:4]
        )
        num_flips += (
            mother_mismatches + father_mismatches[-1] - father_mismatches
        ).min()
        num_mixed += 20 <= bits.sum() < 180
    assert_counts_near_expected(
        {"flips": num_flips, "mixed": num_mixed},
        {"flips": 2000, "mixed": 2000 * 3 / 8 * 0.9 * 0.8},
    )


def test_tours_get_order_crossover_and_occasional_swap_mutation(spark):
    parents_df = make_parent_pairs(
        spark, 1000, "IF(id % 2 = 0, sequence(0, 29), sequence(29, 0)) AS tour"
    )
    mismatch_counts = Counter()
    for row in breeding.breed_tours(parents_df, ["family"], "id", []).collect():
        mother, father = (
            sorted(range(30), reverse=parent_id % 2 == 1) for parent_id in row[2:4]
        )
        possible_crossovers = [
            mother[:cut] + [stop for stop in father if stop not in mother[:cut]]
            for cut in range(30)
        ]
        mismatch_counts[
            (np.array(possible_crossovers) != row.tour).sum(axis=1).min()
        ] += 1
        assert sorted(row.tour) == list(range(30))
    expected_swaps = 2000 * 0.2 * 29 / 30
    assert_counts_near_expected(
        mismatch_counts, {0: 2000 - expected_swaps, 2: expected_swaps}
    )


def test_child_count_matches_population_size_for_problems_with_bounds(
    spark, awkward_tables
):
    children = collect_partition_invariant(
        spark, lambda: populations.breed_populations(spark, awkward_tables)
    )
    children_by_population = group_rows(children, "problem", "population_id")
    for key, rows in group_rows(
        expected.usable(awkward_tables, "solutions", True), "problem", "population_id"
    ).items():
        assert sorted(child.child_no for child in children_by_population[key]) == list(
            range(0 if key[0] == "bare" else len(rows))
        )
        assert {
            parent_id
            for child in children_by_population[key]
            for parent_id in child[3:5]
        } <= {row.id for row in rows}


def test_only_valid_candidates_become_parents(spark, awkward_tables):
    candidates_by_id = {
        row.candidate_id: row for row in table_rows(awkward_tables, "candidates")
    }
    tours = designs.breed_tours(spark, awkward_tables).collect()
    assert [sorted(row.tour) for row in tours] == [[0, 1, 2, 3]] * 3
    plans = designs.breed_antenna_plans(spark, awkward_tables).collect()
    assert len(plans) == 26
    assert {
        (len(row.bits), candidates_by_id[row.mother_id].problem) for row in plans
    } == {(70, "masts")}
