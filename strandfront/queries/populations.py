"""Queries over the ``solutions`` table, which holds the solvers' working populations."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.functions.dominance import clearly_dominates, sort_order
from strandfront.jobs.studies import export_populations, latest_export
from strandfront.operators import hypervolume, neighbors, pairs, selection, strength
from strandfront.operators.archives import margin_archive
from strandfront.operators.breeding import breed_reals
from strandfront.operators.crowding import with_rank_and_crowding
from strandfront.operators.duplicates import find_near_duplicates
from strandfront.operators.indicator_fitness import (
    select_by_indicator,
    with_indicator_fitness,
)
from strandfront.operators.ranking import with_front_rank
from strandfront.operators.sampling import sample_pairs
from strandfront.operators.screening import COLUMN_CHECKS, with_dimensions
from strandfront.operators.skyline import skyline, skyline_by_rule
from strandfront.plans.groups import Groups
from strandfront.plans.limits import TILE_ROWS
from strandfront.plans.lineage import checkpoint, new_scratch_path
from strandfront.plans.lookup import LookupTable
from strandfront.queries.inputs import (
    POPULATION,
    read_group_sizes,
    populations,
    read_valid_rows,
)
from strandfront.sources.tables import read_table

SURVIVORS = 100

_ID = "solution_id"
_SOLUTION = (_ID, *POPULATION)


def population_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Sort each population into successive non-dominated fronts."""
    solutions_df, groups = populations(spark, folder)
    ranked_df = groups.pin(
        with_front_rank(solutions_df, groups).selectExpr(*_SOLUTION, "int(front_rank)")
    )
    return groups.within("front_rank").with_totals(ranked_df, front_size="count(*)")


def tolerant_fronts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each population's Pareto front, plus the solutions dominated only within the noise tolerance."""
    return skyline_by_rule(
        *populations(spark, folder, TILE_ROWS), _ID, clearly_dominates, transitive=True
    ).select(*_SOLUTION)


def crowding_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each solution's crowding distance within its front."""
    scored_df = with_rank_and_crowding(*populations(spark, folder), _ID)
    return scored_df.selectExpr(*_SOLUTION, "int(front_rank)", "crowding")


def strength_fitness(spark: SparkSession, folder: str) -> DataFrame:
    """Score solutions by the strength of their dominators and by their density."""
    scored_df = strength.with_strength_fitness(*populations(spark, folder), _ID)
    return scored_df.select(*_SOLUTION, "strength", "raw_fitness", "fitness")


def net_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Score dominated solutions by net strength and non-dominated solutions by crowding distance."""
    scored_df = strength.with_net_strength(*populations(spark, folder), _ID)
    return scored_df.select(*_SOLUTION, "undominated", "net_strength", "fitness")


def epsilon_dominance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many solutions each solution dominates and is dominated by, using a small relative epsilon."""
    return strength.margin_dominance_counts(*populations(spark, folder), _ID)


def indicator_fitness(spark: SparkSession, folder: str) -> DataFrame:
    """Score solutions by their hypervolume differences against the rest of their population."""
    return with_indicator_fitness(*populations(spark, folder, TILE_ROWS), _ID).select(
        *_SOLUTION, "fitness"
    )


def hypervolume_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each solution's exclusive hypervolume contribution to its front."""
    scored_df = hypervolume.with_contributions(*populations(spark, folder), _ID)
    return scored_df.selectExpr(*_SOLUTION, "int(front_rank)", "contribution")


def drop_worst_contributor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the solution to drop from each population: its worst hypervolume contributor."""
    worst_df = hypervolume.worst_contributors(*populations(spark, folder), _ID)
    return worst_df.selectExpr(*POPULATION, _ID, "int(front_rank)", "front_size")


def select_rank_crowding(spark: SparkSession, folder: str) -> DataFrame:
    """Select each population's survivors by front rank, then by crowding distance."""
    survivors_df = selection.select_by_rank_and_crowding(
        *populations(spark, folder), _ID, SURVIVORS
    )
    return survivors_df.selectExpr(*_SOLUTION, "int(front_rank)", "crowding")


def select_stepwise_crowding(spark: SparkSession, folder: str) -> DataFrame:
    """Select each population's survivors by iteratively removing the most crowded solution from the last front."""
    survivors_df = selection.select_by_stepwise_crowding(
        *populations(spark, folder), _ID, SURVIVORS
    )
    return survivors_df.selectExpr(*_SOLUTION, "int(front_rank)")


def select_environmental(spark: SparkSession, folder: str) -> DataFrame:
    """Select each population's survivors by strength fitness, with density-based truncation."""
    survivors_df = selection.select_by_strength(
        *populations(spark, folder), _ID, SURVIVORS
    )
    return survivors_df.select(*_SOLUTION, "undominated")


def select_indicator_fitness(spark: SparkSession, folder: str) -> DataFrame:
    """Select each population's survivors by iteratively removing the solution with the worst hypervolume-difference fitness."""
    return select_by_indicator(*populations(spark, folder), _ID, SURVIVORS).select(
        *_SOLUTION
    )


def select_diverse_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Select the ten best solutions per population, then the ten farthest from those already selected."""
    selected_df = selection.select_diverse(
        *_read_complete_solutions(spark, folder), _ID, best=10, farthest=10
    )
    return selected_df.select(*_SOLUTION, "pick_no", "separation")


def epsilon_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each population to an epsilon archive, in which new solutions replace members within a small margin."""
    return margin_archive(*populations(spark, folder, with_variables=True), _ID).select(
        *_SOLUTION
    )


def near_duplicate_solutions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the solutions that are near-duplicates of an earlier design for the same problem, across all populations."""
    return find_near_duplicates(
        read_valid_rows(spark, folder, "solutions", "variables"), ["problem"], _ID
    )


def dominance_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dominance relation and the tournament winner for every pair of solutions in a population."""
    solutions_df, groups = populations(spark, folder, TILE_ROWS)
    return pairs.dominance_pairs(solutions_df, groups, _ID)


def distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances within each population, in both objective space and variable space."""
    solutions_df, groups = populations(spark, folder, TILE_ROWS, with_variables=True)
    return pairs.pair_distances(
        with_dimensions(solutions_df, read_table(spark, folder, "problems")),
        groups,
        _ID,
        objective_distance="objectives",
        variable_distance=f"IF({COLUMN_CHECKS['variables']}, variables, NULL)",
    )


def distance_to_best_front(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each solution's variable-space distance to the nearest non-dominated solution in its population."""
    solutions_df, groups = _read_complete_solutions(spark, folder)
    front_df = checkpoint(
        skyline(solutions_df, groups).select(*POPULATION, _ID, "variables")
    )
    return neighbors.nearest_members(
        solutions_df, LookupTable(front_df, POPULATION), _ID, "variables"
    )


def breed_populations(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Breed the next generation of each population, selecting parents by rank and crowding distance."""
    solutions_df, groups = _read_complete_solutions(spark, folder)
    scored_df = with_rank_and_crowding(solutions_df, groups, _ID)
    return breed_reals(
        scored_df,
        read_table(spark, folder, "problems"),
        groups,
        _ID,
        sort_order("rank_crowding"),
        seed,
    )


def torus_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each solution's eight neighbors, with its population arranged on a square toroidal grid."""
    return neighbors.torus_neighbors(
        read_table(spark, folder, "solutions"), POPULATION, _ID
    )


def random_pair_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample enough random pairs of distinct solutions to breed one generation of each population."""
    pairs_df = sample_pairs(
        read_table(spark, folder, "solutions"), POPULATION, _ID, seed
    )
    return pairs_df.selectExpr(*POPULATION, "int(draw_no)", "id_a", "id_b")


def best_worst_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each population's best and worst solution under seven of the named sort orders."""
    solutions_df, groups = populations(spark, folder)
    neighbors_df = groups.pin(neighbors.with_neighbors(solutions_df, groups, _ID, 2))
    neighbors_df = neighbors_df.selectExpr(
        *solutions_df.columns, "get(neighbor_distances, 1) AS distance"
    )
    scored_df = strength.with_net_strength(neighbors_df, groups, _ID).drop("fitness")
    scored_df = scored_df.selectExpr(
        "*",
        "raw_fitness + 1 / (distance + 2) AS fitness",
        "int(violation < 0) AS n_violated",
    )
    order_names = (
        "objective",
        "violated_count",
        "crowding",
        "fitness",
        "fitness_crowding",
        "net_strength",
        "distance",
    )
    return selection.best_and_worst(
        scored_df, groups, _ID, **{name: sort_order(name) for name in order_names}
    )


def front_files_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each population to objective and variable files, then read them back."""
    output_path = new_scratch_path(spark, "populations")
    export_populations(
        read_valid_rows(spark, folder, "solutions", "objectives", "variables"),
        output_path,
    )
    return latest_export(spark, output_path)


def _read_complete_solutions(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Groups]:
    solutions_df = read_valid_rows(
        spark, folder, "solutions", "objectives", "violation", "variables"
    )
    return solutions_df, read_group_sizes(spark, folder, "solutions", POPULATION)
