"""Preference vectors, which assign a weight to each objective."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strandfront.functions.text import LINE_END_PATTERN, parse_decimal_array
from strandfront.functions.vectors import is_finite_vector
from strandfront.kernels.neighbors import find_minimax_points
from strandfront.operators.extremes import with_objective_bounds
from strandfront.operators.neighbors import with_neighbors
from strandfront.plans.groups import Groups
from strandfront.plans.lookup import LookupTable

# Replaces zero weights so that no objective is ignored entirely.
MIN_WEIGHT = 0.0001


def weight_vectors(problems: DataFrame, even_pairs: int = 0) -> DataFrame:
    """Return each problem's ``weights`` vectors, with their index ``weight_no`` and total count ``n_weights``.

    Vectors are parsed from the lines of ``weight_file`` that have one finite number per objective. If ``even_pairs``
    is set, two-objective problems get that many evenly spaced vectors instead.
    """
    parsed_lines_sql = f"transform(split(weight_file, {LINE_END_PATTERN}), _line -> {parse_decimal_array('_line')})"
    vectors_sql = (
        f"filter({parsed_lines_sql}, _v -> {is_finite_vector('_v', 'n_objectives')})"
    )
    if even_pairs:
        n_steps = even_pairs - 1
        even_pairs_sql = f"transform(sequence(0, {n_steps}), _i -> array(_i / {n_steps}, 1 - _i / {n_steps}))"
        vectors_sql = f"IF(n_objectives = 2, {even_pairs_sql}, {vectors_sql})"
    return problems.selectExpr("problem", f"{vectors_sql} AS vectors").selectExpr(
        "problem",
        "size(vectors) AS n_weights",
        "posexplode(vectors) AS (weight_no, weights)",
    )


def weight_neighborhoods(weights_df: DataFrame, size_divisor: int = 10) -> DataFrame:
    """Return the ``n_weights div size_divisor`` nearest neighbours of each of the ``weight_vectors``, including itself."""
    max_n_weights = weights_df.agg(F.max("n_weights")).first()[0] or 0
    groups = Groups.among(weights_df, max_n_weights, ["problem"])
    nearest_sql = f"slice(arrays_zip(neighbor_ids, neighbor_distances), 1, n_weights div {size_divisor})"
    return (
        with_neighbors(
            weights_df,
            groups,
            "weight_no",
            max(1, max_n_weights // size_divisor),
            "weights",
        )
        .selectExpr(
            "problem", "weight_no", f"posexplode({nearest_sql}) AS (place, neighbor)"
        )
        .selectExpr(
            "problem",
            "weight_no",
            "place + 1 AS place",
            "int(neighbor.neighbor_ids) AS neighbor_no",
            "neighbor.neighbor_distances AS distance",
        )
    )


def best_by_preference(
    df: DataFrame, weights_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the id with the lowest ``score`` for each problem and weight vector. Ties go to the lowest id.

    The score is the weighted Chebyshev distance from the problem's ideal point in objective space.
    Scan tasks pre-aggregate their rows to one candidate per vector, so only candidates are shuffled.
    """

    def find_best_candidates(ids, offsets, weight_numbers, weights):
        order = np.argsort(ids)
        indices, scores = find_minimax_points(
            np.where(weights == 0, MIN_WEIGHT, weights), offsets[order], np.multiply
        )
        return weight_numbers, ids[order][indices], scores

    ideal_offsets_df = with_objective_bounds(df, ["problem"]).selectExpr(
        "problem",
        id_column,
        "zip_with(objectives, _low, (_a, _b) -> _a - _b) AS offsets",
    )
    lookup = LookupTable(
        weights_df.select("problem", "weight_no", "weights"), ["problem"]
    )
    return (
        lookup.meet(
            ideal_offsets_df,
            find_best_candidates,
            [id_column, "offsets"],
            f"weight_no int, {id_column} long, score double",
        )
        .groupBy("problem", "weight_no")
        .agg(expr(f"min(struct(score, {id_column})) AS best"))
        .select("problem", "weight_no", f"best.{id_column}", "best.score")
    )
