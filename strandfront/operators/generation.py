"""Random sampling of new designs. Results are deterministic for a given seed, regardless of partitioning."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from strandfront.arguments import require_positive
from strandfront.functions.draws import random_bits, uniform, random_int_below
from strandfront.functions.formulas import Formulas
from strandfront.operators.duplicates import drop_near_duplicates
from strandfront.operators.scoring import BITS_PER_REAL, HAS_BOUNDS
from strandfront.operators.skyline import skyline
from strandfront.plans.groups import Groups
from strandfront.plans.ordering import numbered
from strandfront.plans.tasks import spread

_DRAWS_PER_TASK = 1 << 22


def random_designs(
    candidates: DataFrame, problems: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample a uniformly random design for each ``candidate_id``, in the column that matches its problem's encoding."""
    hash_keys = "candidate_id", "i"
    reals_expr = f"transform(sequence(0, n_variables - 1), i -> {_interpolate_bounds('i', uniform(seed, *hash_keys))})"
    n_bits = f"n_variables * IF(encoding = 'binary_real', {BITS_PER_REAL}, 1)"
    words_expr = f"transform(sequence(0, {n_bits} div 64), i -> lpad(bin({random_bits(seed, *hash_keys)}), 64, '0'))"
    bits_expr = f"left(concat_ws('', {words_expr}), {n_bits})"
    tour_expr = f"sort_array(transform(sequence(0, n_variables - 1), i -> struct({random_bits(seed, *hash_keys)}, i))).i"
    return candidates.join(problems, "problem").selectExpr(
        "candidate_id",
        "problem",
        f"IF(encoding = 'real' AND {HAS_BOUNDS}, {reals_expr}, NULL) AS variables",
        f"IF(encoding IN ('binary', 'binary_real', 'site_choice'), {bits_expr}, NULL) AS bits",
        f"IF(encoding = 'permutation', {tour_expr}, NULL) AS tour",
    )


def stratified_designs(
    candidates: DataFrame, problems: DataFrame, seed: int = 0, num_strata: int = 4
) -> DataFrame:
    """Sample real-valued designs so that each batch evenly covers ``num_strata`` equal-width strata of every variable.

    For each variable, the batch is randomly permuted and assigned to strata round-robin, starting at a random stratum.
    """
    batch_keys = ["problem", "batch_id"]
    bounded_problems = problems.filter(f"encoding = 'real' AND {HAS_BOUNDS}")
    batch_rows = candidates.select("candidate_id", *batch_keys).join(
        bounded_problems.select("problem", "n_variables"), "problem"
    )
    groups = Groups.of(batch_rows, batch_keys)
    if groups.oversized is None:
        # Repartition the narrow rows up front so that stratum assignment and the aggregation share one shuffle.
        batch_rows = spread(batch_rows, *batch_keys)
    exploded = batch_rows.withColumn(
        "axis", expr("explode(sequence(0, n_variables - 1))")
    )
    random_order = [
        expr(random_bits(seed, "candidate_id", "axis", "'turn'")),
        "candidate_id",
    ]
    stratum_expr = f"(turn + {random_int_below(str(num_strata), seed, *batch_keys, 'axis')}) % {num_strata}"
    fraction_expr = f"({stratum_expr} + {uniform(seed, 'candidate_id', 'axis')}) / {num_strata} AS share"
    return (
        numbered(exploded, groups.within("axis"), random_order, "turn")
        .groupBy("candidate_id", *batch_keys)
        .agg(
            expr(
                f"sort_array(collect_list(struct(axis, {fraction_expr}))).share AS shares"
            )
        )
        .join(bounded_problems, "problem")
        .selectExpr(
            "candidate_id",
            *batch_keys,
            f"transform(shares, (share, i) -> {_interpolate_bounds('i', 'share')}) AS variables",
        )
    )


def random_search(
    problems: DataFrame,
    problem: str,
    formulas: Formulas,
    runs: int,
    draws: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``draws`` uniform designs per ``run_no`` and keep the feasible, non-dominated ones, dropping near-duplicates.

    Returns an empty DataFrame if the problem or its bounds are missing.
    """
    require_positive(runs=runs, draws=draws)
    spark = problems.sparkSession
    n_variables = formulas.n_variables
    problem_row = (
        problems.filter(col("problem") == problem)
        .filter(f"{HAS_BOUNDS} AND n_variables = {n_variables}")
        .first()
    )
    total_draws = runs * draws if problem_row else 0
    bounds = (
        zip(problem_row.lower_limits, problem_row.upper_limits)
        if problem_row
        else [(0.0, 1.0)] * n_variables
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_draws // _DRAWS_PER_TASK
    )
    # Use one scalar column per variable so that sampling, scoring and filtering all stay in whole-stage codegen.
    variables = {
        f"x{axis}": expr(
            f"{low!r}D + {high - low!r}D * {uniform(seed, 'run_no', 'draw_no', str(axis))}"
        )
        for axis, (low, high) in enumerate(bounds)
    }
    variable_names = list(variables)
    objectives = formulas.values("objectives", variable_names)
    feasibility_checks = [
        value >= 0 for value in formulas.values("constraints", variable_names)
    ]
    finite_checks = [F.abs(value) < math.inf for value in objectives]
    scored = (
        spark.range(0, total_draws, numPartitions=num_partitions)
        .selectExpr(f"int(id div {draws}) AS run_no", f"id % {draws} AS draw_no")
        .withColumns(variables)
        .filter(reduce(and_, feasibility_checks + finite_checks))
        .select(
            "run_no",
            "draw_no",
            array(*variable_names).alias("variables"),
            array(*objectives).alias("objectives"),
        )
    )
    return drop_near_duplicates(
        skyline(scored, ["run_no"], "objectives"), ["run_no"], "draw_no"
    )


def _interpolate_bounds(axis: str, fraction: str) -> str:
    low = f"lower_limits[{axis}]"
    high = f"upper_limits[{axis}]"
    return f"least({low} + {fraction} * ({high} - {low}), {high})"
