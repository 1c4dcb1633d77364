"""Queries that score the proposed designs in the ``candidates`` table and search for new ones."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.functions.dominance import constrained_criteria, sort_order
from strandfront.functions.formulas import CONSTRAINED_PROBLEMS, KNOWN_PROBLEMS
from strandfront.jobs.searches import (
    evolve_batches,
    search_plans,
    run_random_search,
    search_tours,
)
from strandfront.operators import breeding, generation, pairs, scoring
from strandfront.operators.crowding import with_rank_and_crowding
from strandfront.operators.evolution import PLAN_EFFORT, TOUR_EFFORT, Effort
from strandfront.operators.skyline import skyline
from strandfront.plans.groups import Groups
from strandfront.plans.lineage import new_scratch_path
from strandfront.queries.inputs import read_group_sizes
from strandfront.sources.formulas import read_formulas
from strandfront.sources.tables import read_table

_CANDIDATE = ("candidate_id", "problem")
_PLAN_OBJECTIVES = "array(n_sites, uncovered_pct)"
_TWO_OBJECTIVES = ("objectives[0] AS f1", "objectives[1] AS f2")


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the objectives of each real-valued design using its problem's formulas."""
    scored_df = scoring.with_objectives(
        scoring.filter_within_bounds(*_read_candidates_and_problems(spark, folder)),
        KNOWN_PROBLEMS,
    )
    return scored_df.selectExpr(
        *_CANDIDATE, *_TWO_OBJECTIVES, "get(objectives, 2) AS f3"
    )


def score_by_formulas(spark: SparkSession, folder: str) -> DataFrame:
    """Score all candidates and solutions, real-valued or binary-encoded, using the expressions in ``problem_formulas``."""
    candidates_df, problems_df = _read_candidates_and_problems(spark, folder)
    real_candidates_df = scoring.real_designs(candidates_df, problems_df)
    solutions_df = scoring.filter_within_bounds(
        read_table(spark, folder, "solutions"), problems_df
    )
    designs_df = real_candidates_df.selectExpr(
        "'candidates' AS origin", "candidate_id AS design_id", "problem", "variables"
    )
    designs_df = designs_df.union(
        solutions_df.selectExpr("'solutions'", "solution_id", "problem", "variables")
    )
    formulas = read_formulas(read_table(spark, folder, "problem_formulas"), problems_df)
    return scoring.with_scores(designs_df, formulas).select(
        *designs_df.columns, "objectives", "n_violated", "violation"
    )


def constraint_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of violated constraints and the total violation for each design."""
    violations_df = scoring.with_violation(
        scoring.filter_within_bounds(*_read_candidates_and_problems(spark, folder)),
        CONSTRAINED_PROBLEMS,
    )
    return violations_df.selectExpr(
        *_CANDIDATE, "n_violated", "violation", "n_violated = 0 AS feasible"
    )


def scored_candidate_front(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pareto front of each constrained problem's designs, with near-duplicates removed."""
    designs_df = scoring.filter_within_bounds(
        *_read_candidates_and_problems(spark, folder)
    ).select(*_CANDIDATE, "variables")
    front_df = scoring.non_dominated_designs(
        designs_df, CONSTRAINED_PROBLEMS, ["problem"], "candidate_id"
    )
    return front_df.selectExpr(*_CANDIDATE, *_TWO_OBJECTIVES, "violation")


def decode_binary_reals(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bit strings into bounded real variables."""
    return scoring.decode_binary_reals(*_read_candidates_and_problems(spark, folder))


def bit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the set bits in each bit-string design and flag the best design per problem."""
    return scoring.bit_counts(*_read_candidates_and_problems(spark, folder))


def hamming_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Hamming distances within each batch and flag the pairs distant enough for crossover."""
    return pairs.hamming_pairs(
        read_table(spark, folder, "candidates"), ["batch_id"], "candidate_id"
    )


def tour_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length of each candidate closed tour and flag the shortest per problem."""
    return scoring.tour_lengths(*_read_candidates_and_problems(spark, folder))


def antenna_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the antenna count and the uncovered terrain for each radio network plan."""
    return scoring.antenna_coverage(*_read_candidates_and_problems(spark, folder))


def antenna_plan_front(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pareto front of radio network plans by antenna count and coverage."""
    plans_df = antenna_coverage(spark, folder).drop("n_violated")
    return skyline(
        plans_df, ["problem"], constrained_criteria(_PLAN_OBJECTIVES, "violation")
    ).select(*plans_df.columns)


def breed_tours(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Breed the next generation of each problem's tours, selecting parents by tour length."""
    tours_df = read_table(spark, folder, "candidates").join(
        tour_lengths(spark, folder), list(_CANDIDATE)
    )
    return breeding.breed_tours(
        tours_df, _problem_groups(spark, folder), "candidate_id", ["tour_length"], seed
    )


def breed_antenna_plans(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Breed the next generation of each problem's radio network plans, selecting parents by rank and crowding distance."""
    groups = _problem_groups(spark, folder)
    scores_df = antenna_coverage(spark, folder).selectExpr(
        *_CANDIDATE, f"{_PLAN_OBJECTIVES} AS objectives", "violation"
    )
    ranked_df = with_rank_and_crowding(groups.pin(scores_df), groups, "candidate_id")
    plans_df = (
        read_table(spark, folder, "candidates")
        .select(*_CANDIDATE, "bits")
        .join(ranked_df, list(_CANDIDATE))
    )
    return breeding.breed_bits(
        plans_df, groups, "candidate_id", sort_order("rank_crowding"), seed
    )


def random_candidates(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate a uniformly random design to replace each candidate."""
    return generation.random_designs(
        *_read_candidates_and_problems(spark, folder), seed
    )


def stratified_candidates(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate real-valued designs by stratified sampling, so each batch covers every variable's range evenly."""
    return generation.stratified_designs(
        *_read_candidates_and_problems(spark, folder), seed
    )


def random_search_front(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Run 100 random searches of 25,000 designs each on the ``disc`` problem and return their Pareto fronts."""
    fronts_df = run_random_search(
        read_table(spark, folder, "problems"),
        "disc",
        new_scratch_path(spark, "searches"),
        seed=seed,
    )
    return fronts_df.selectExpr(
        "run_no",
        "int(draw_no)",
        "variables[0] AS x1",
        "variables[1] AS x2",
        *_TWO_OBJECTIVES,
    )


def evolve_front(
    spark: SparkSession, folder: str, effort: Effort = Effort()
) -> DataFrame:
    """Evolve each batch of designs for the ``convex`` problem within the unit cube and return its Pareto front."""
    n_variables = KNOWN_PROBLEMS["convex"].n_variables
    problem_df = spark.sql(
        f"VALUES ('convex', 'real', {n_variables}, array_repeat(0D, {n_variables}), array_repeat(1D, {n_variables})) "
        "AS unit_cube(problem, encoding, n_variables, lower_limits, upper_limits)"
    )
    fronts_df = evolve_batches(
        read_table(spark, folder, "candidates"),
        problem_df,
        new_scratch_path(spark, "evolved"),
        effort,
    )
    return fronts_df.selectExpr(
        "batch_id", "int(line_no) AS point_no", "variables", *_TWO_OBJECTIVES
    )


def antenna_plan_search(
    spark: SparkSession, folder: str, effort: Effort = PLAN_EFFORT
) -> DataFrame:
    """Evolve each batch of radio network plans and return its Pareto front by antenna count and coverage."""
    fronts_df = search_plans(
        *_read_candidates_and_problems(spark, folder),
        new_scratch_path(spark, "plans"),
        effort,
    )
    score_exprs = (
        "int(objectives[0]) AS n_sites",
        "objectives[1] AS uncovered_pct",
        "violation",
    )
    return fronts_df.selectExpr("problem", "batch_id", *score_exprs, "bits")


def tour_search(
    spark: SparkSession, folder: str, effort: Effort = TOUR_EFFORT
) -> DataFrame:
    """Evolve each batch of closed tours and return the shortest tour found, along with the shortest initial length."""
    tours_df = search_tours(
        *_read_candidates_and_problems(spark, folder),
        new_scratch_path(spark, "tours"),
        effort,
    )
    shortest_tour_exprs = "tour", "bigint(objectives[0]) AS tour_length"
    return tours_df.selectExpr(
        "problem", "batch_id", "n_starts", "start_length", *shortest_tour_exprs
    )


def _read_candidates_and_problems(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "candidates"), read_table(
        spark, folder, "problems"
    )


def _problem_groups(spark: SparkSession, folder: str) -> Groups:
    return read_group_sizes(spark, folder, "candidates", ("problem",))
