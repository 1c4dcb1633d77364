"""Optimization jobs that save each run's Pareto front as FUN and VAR files."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from strandfront.functions.formulas import KNOWN_PROBLEMS, Formulas
from strandfront.operators.evolution import (
    PLAN_EFFORT,
    TOUR_EFFORT,
    Effort,
    evolve,
    evolve_plans,
    evolve_tours,
)
from strandfront.operators.generation import random_search
from strandfront.operators.scoring import (
    HAS_BOUNDS,
    antenna_coverage,
    real_designs,
    tour_lengths,
    variable_count,
)
from strandfront.plans.groups import Transform
from strandfront.plans.lineage import checkpoint
from strandfront.plans.ordering import numbered
from strandfront.plans.tasks import get_parallelism
from strandfront.sinks.studies import write_fronts
from strandfront.sinks.tables import StoredTable
from strandfront.storage import publishing

# Runs are committed in chunks of this many per task, which limits the work lost if the job is interrupted.
_RUNS_PER_TASK = 256
_RUN_KEY_COLUMNS = ["problem", "batch_id"]


def run_random_search(
    problems: DataFrame,
    problem: str,
    output: str,
    n_runs: int = 100,
    n_samples: int = 25_000,
    seed: int = 0,
    formulas: Mapping[str, Formulas] = KNOWN_PROBLEMS,
) -> DataFrame:
    """Write and return the Pareto fronts of independent random searches. Fails if ``output`` already exists."""
    if problem not in formulas:
        raise ValueError(
            f"there are no formulas for {problem!r}, only for {', '.join(formulas)}"
        )
    with publishing(problems.sparkSession, output) as staging:
        fronts = checkpoint(
            random_search(problems, problem, formulas[problem], n_runs, n_samples, seed)
        )
        write_fronts(
            numbered(fronts, ["run_no"], ["draw_no"], "line_no"), staging, [], "run_no"
        )
    return fronts


def evolve_batches(
    candidates: DataFrame,
    problems: DataFrame,
    folder: str,
    effort: Effort = Effort(),
    formulas: Mapping[str, Formulas] = KNOWN_PROBLEMS,
) -> DataFrame:
    """Evolve each problem's candidate batches as independent runs, skipping runs already saved in ``folder``.

    Returns the Pareto fronts of both new and skipped runs. Problems without variable bounds or matching formulas
    are ignored. Binary-encoded candidates are decoded and evolved as real-valued variables.
    """
    solvable = problems.filter(HAS_BOUNDS).filter(
        variable_count(formulas) == col("n_variables")
    )
    designs = real_designs(candidates, solvable).select(
        *_RUN_KEY_COLUMNS, "candidate_id", "variables"
    )
    search = partial(
        evolve,
        limits=solvable,
        keys=_RUN_KEY_COLUMNS,
        id_column="candidate_id",
        formulas=formulas,
        effort=effort,
    )
    return _run_pending_searches(
        designs, search, folder, "variables array<double>", "variables"
    )


def search_plans(
    candidates: DataFrame,
    problems: DataFrame,
    folder: str,
    effort: Effort = PLAN_EFFORT,
) -> DataFrame:
    """Evolve radio network plans as in ``evolve_batches``. Each line of a VAR file is one bit string."""
    plans = candidates.join(
        antenna_coverage(candidates, problems), "candidate_id", "left_semi"
    )
    search = partial(
        evolve_plans, problems=problems, keys=_RUN_KEY_COLUMNS, effort=effort
    )
    return _run_pending_searches(plans, search, folder, "bits string", "array(bits)")


def search_tours(
    candidates: DataFrame,
    problems: DataFrame,
    folder: str,
    effort: Effort = TOUR_EFFORT,
) -> DataFrame:
    """Evolve traveling salesman tours as in ``evolve_batches``.

    Each run also reports the number of initial tours (``n_starts``) and their minimum length (``start_length``).
    """
    tours = candidates.join(
        tour_lengths(candidates, problems).select("candidate_id", "tour_length"),
        "candidate_id",
    )
    search = partial(
        evolve_tours, problems=problems, keys=_RUN_KEY_COLUMNS, effort=effort
    )
    start_stats = tours.groupBy(*_RUN_KEY_COLUMNS).agg(
        expr("count(*) AS n_starts"), expr("min(tour_length) AS start_length")
    )
    return start_stats.join(
        _run_pending_searches(
            tours.drop("tour_length"), search, folder, "tour array<int>", "tour"
        ),
        _RUN_KEY_COLUMNS,
    )


def _run_pending_searches(
    designs: DataFrame,
    search: Transform,
    folder: str,
    design_ddl: str,
    variables_sql: str,
) -> DataFrame:
    """Execute and save the runs missing from ``folder``, and return the fronts of all requested runs.

    ``design_ddl`` defines the design column of the fronts. ``variables_sql`` is the expression written to VAR files.
    """
    schema = f"problem string, batch_id long, line_no long, {design_ddl}, objectives array<double>, violation double"
    fronts_table = StoredTable(designs.sparkSession, f"{folder}/_fronts", schema)
    pending = checkpoint(
        designs.join(
            fronts_table.read().select(*_RUN_KEY_COLUMNS).distinct(),
            _RUN_KEY_COLUMNS,
            "left_anti",
        )
    )
    n_chunks = math.ceil(
        pending.select(*_RUN_KEY_COLUMNS).distinct().count()
        / (_RUNS_PER_TASK * get_parallelism(pending))
    )
    for chunk in range(n_chunks):
        fronts = checkpoint(
            search(
                pending.filter(
                    pmod(xxhash64(*_RUN_KEY_COLUMNS), lit(n_chunks)) == chunk
                )
            )
        )
        write_fronts(
            fronts.withColumn("variables", expr(variables_sql)),
            folder,
            ["problem"],
            "batch_id",
        )
        fronts_table.append(fronts_table.next_version(), fronts)
    return fronts_table.read().join(
        designs.select(*_RUN_KEY_COLUMNS).distinct(), _RUN_KEY_COLUMNS, "left_semi"
    )
