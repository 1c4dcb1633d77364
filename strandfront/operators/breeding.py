"""Generate offspring for populations stored as DataFrames.

Scoring, selection and one of these operators make up one generation of an evolutionary search. Unlike the runs
in ``evolution``, this supports populations of any size and designs scored by an external simulation.
Each group produces one child per input row, numbered by ``child_no``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.functions.draws import random_bits, random_int_below
from strandfront.functions.variation import (
    blended,
    flipped,
    perturbed,
    rerouted,
    spliced,
    swapped,
)
from strandfront.operators.scoring import HAS_BOUNDS
from strandfront.plans.groups import Grouping, Groups
from strandfront.plans.lineage import checkpoint
from strandfront.plans.ordering import Order, numbered

_WORKING_COLUMNS = ("mother", "father", "luck")


def select_parents(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    design_column: str,
    order_by: Order,
    seed: int,
) -> DataFrame:
    """Return the id and ``design_column`` of each child's ``mother`` and ``father``, plus a per-child seed, ``luck``.

    Each parent is chosen by binary tournament: of two random rows, the one that sorts first by ``order_by`` wins.
    """
    groups = Groups.of(df, by)
    keys = list(groups.keys)
    ranked = numbered(groups.pin(df), groups, [*order_by, id_column], "place")
    ranked = checkpoint(ranked.select(*keys, "place", id_column, design_column))
    children = groups.with_totals(ranked, size="count(*)").selectExpr(
        *keys,
        "place AS child_no",
        "size",
        f"{random_bits(seed, *keys, 'place')} AS luck",
    )
    for parent in ("mother", "father"):
        first_rank, second_rank = (
            random_int_below("size", 0, "luck", f"'{parent}'", salt) for salt in "12"
        )
        candidates = ranked.toDF(*keys, "place", f"{parent}_id", parent)
        children = children.withColumn(
            "place", expr(f"least({first_rank}, {second_rank})")
        ).join(candidates, [*keys, "place"])
    return children.drop("place", "size")


def breed_reals(
    df: DataFrame,
    problems: DataFrame,
    by: Grouping,
    id_column: str,
    order_by: Order,
    seed: int = 0,
) -> DataFrame:
    """Generate children with new ``variables`` within their problem's bounds. Problems without bounds are skipped."""
    bounds = problems.filter(HAS_BOUNDS).selectExpr(
        "problem", "lower_limits AS low", "upper_limits AS high"
    )
    child_expr = perturbed(blended(*_WORKING_COLUMNS), "low", "high", "luck")
    parents = select_parents(df, by, id_column, "variables", order_by, seed).join(
        bounds, "problem"
    )
    return parents.withColumn("variables", expr(child_expr)).drop(
        "low", "high", *_WORKING_COLUMNS
    )


def breed_bits(
    df: DataFrame, by: Grouping, id_column: str, order_by: Order, seed: int = 0
) -> DataFrame:
    """Generate children with new ``bits``. All bit strings in a group must have the same length."""
    return (
        select_parents(df, by, id_column, "bits", order_by, seed)
        .withColumn("bits", expr(spliced(*_WORKING_COLUMNS)))
        .withColumn("bits", expr(flipped("bits", "luck")))
        .drop(*_WORKING_COLUMNS)
    )


def breed_tours(
    df: DataFrame, by: Grouping, id_column: str, order_by: Order, seed: int = 0
) -> DataFrame:
    """Generate children with a new ``tour``. All tours in a group must visit the same stops."""
    return (
        select_parents(df, by, id_column, "tour", order_by, seed)
        .withColumn("tour", expr(rerouted(*_WORKING_COLUMNS)))
        .withColumn("tour", expr(swapped("tour", "luck")))
        .drop(*_WORKING_COLUMNS)
    )
