"""Dominance rules and common sort orders for solutions.

Objectives are minimised. The constraint violation is 0 for a feasible solution and negative otherwise.

Operators accept a dominance rule as *criteria*: an expression for a finite vector, where one row dominates another
if and only if its vector is no larger in every component and smaller in at least one. ``"objectives"`` gives plain
Pareto dominance, ``negate_vector("objectives")`` maximises, and ``CONSTRAINED_CRITERIA`` compares feasibility first.
"""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import exists, expr, forall, least, struct, when, zip_with

from strandfront.functions.vectors import vector_sum

# Dividing a solution's objectives by this factor applies a relative margin of 0.75%.
MARGIN_FACTOR = 1.0075

_WORST_OBJECTIVE_SQL = f"{sys.float_info.max!r}D"


def constrained_criteria(objectives: str, violation: str) -> str:
    """Build criteria that prefer the smaller violation magnitude and compare objectives only for feasible rows.

    Infeasible rows get the worst possible value in every objective, so two rows with the same
    negative violation never dominate each other.
    """
    worst_objectives = f"array_repeat({_WORST_OBJECTIVE_SQL}, size({objectives}))"
    return f"IF({violation} < 0, concat({worst_objectives}, array(-{violation})), concat({objectives}, array(0D)))"


CONSTRAINED_CRITERIA = constrained_criteria("objectives", "violation")


def is_infeasible_vector(vector: str) -> str:
    """Check whether a vector is the ``constrained_criteria`` encoding of an infeasible row.

    Other criteria must not produce vectors that match this encoding.
    """
    return f"(size({vector}) > 1 AND get({vector}, 0) = {_WORST_OBJECTIVE_SQL} AND try_element_at({vector}, -1) > 0)"


def dominates(a: str, b: str) -> str:
    """Check whether vector ``a`` is no larger than ``b`` in every component and smaller in at least one."""
    return (
        f"({a} < {b} AND forall(zip_with({a}, {b}, (_a, _b) -> _a <= _b), _ok -> _ok))"
    )


def clearly_dominates(a: Column, b: Column, factor: float = MARGIN_FACTOR) -> Column:
    """Check whether solution ``a`` dominates ``b`` by a relative margin.

    True if ``a`` has the smaller violation magnitude, or if both are feasible and ``a`` is no worse in every objective
    and better by the margin in at least one. The rule is transitive, but cannot be expressed as criteria.
    """
    pairs = zip_with(
        a.objectives,
        b.objectives,
        lambda x, y: struct(x.alias("own"), y.alias("other")),
    )
    no_worse_in_all = forall(pairs, lambda pair: pair.own <= pair.other)
    better_by_margin = exists(
        pairs, lambda pair: pair.own < least(pair.other / factor, pair.other * factor)
    )
    dominates_on_objectives = (
        (a.violation >= 0)
        & (a.objectives < b.objectives)
        & no_worse_in_all
        & better_by_margin
    )
    return when(b.violation < 0, a.violation > b.violation).otherwise(
        dominates_on_objectives
    )


def apply_margin(objectives: str, factor: float = MARGIN_FACTOR) -> str:
    """Divide each objective by ``factor`` to apply a relative margin before comparison."""
    return f"transform({objectives}, _x -> _x / {factor!r}D)"


def total_violation(constraints: str) -> str:
    """Sum the negative values in a constraint array. The result is 0 if all constraints are satisfied."""
    return vector_sum(f"filter({constraints}, _c -> _c < 0)")


def violated_count(constraints: str) -> str:
    """Count the negative values in a constraint array."""
    return f"size(filter({constraints}, _c -> _c < 0))"


def sort_order(name: str, objective: int = 0) -> list[Column]:
    """Return the sort keys for a named ordering, best first, using columns added by this library's operators."""
    sort_keys_by_name = {
        "objective": [f"objectives[{objective}]"],
        "lexicographic": ["objectives"],
        "objective_sum": [vector_sum("objectives")],
        "feasible_first": ["-violation", vector_sum("objectives")],
        "violated_count": ["n_violated"],
        "rank": ["front_rank"],
        "crowding": ["-crowding"],
        "rank_crowding": ["front_rank", "-crowding"],
        "fitness": ["fitness"],
        "fitness_crowding": ["fitness", "-crowding"],
        "net_strength": ["NOT undominated", "-IF(undominated, crowding, net_strength)"],
        "distance": ["distance"],
    }
    if name not in sort_keys_by_name:
        raise ValueError(
            f"unknown sort order {name!r}; choose from {', '.join(sort_keys_by_name)}"
        )
    return [expr(sql) for sql in sort_keys_by_name[name]]
