"""Scores based on how many rows a solution dominates or is dominated by.

Each score is a weighted count over an orthant of the space, so dominance pairs are never materialized.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strandfront.functions.dominance import (
    CONSTRAINED_CRITERIA,
    MARGIN_FACTOR,
    dominates,
    apply_margin,
)
from strandfront.functions.vectors import negate_vector
from strandfront.kernels.dominance import (
    dominator_weight,
    aggregate_dominators,
    sum_weights_by_group,
)
from strandfront.kernels.fitness import margin_scores, strength_scores
from strandfront.kernels.space import distinct_rows, project_onto_regions
from strandfront.operators.crowding import with_crowding
from strandfront.operators.neighbors import with_density
from strandfront.plans.cells import CellPartitioning, join_on_point
from strandfront.plans.groups import Grouping, Groups
from strandfront.plans.lineage import checkpoint
from strandfront.plans.tasks import extend_groups


def with_dominator_weight(
    df: DataFrame, by: Grouping, criteria: str, weight: str, output_column: str
) -> DataFrame:
    """Add the sum of the integer ``weight`` over each row's dominators in its group as ``output_column``."""
    groups = Groups.of(df, by)
    return groups.split(
        df.selectExpr("*", f"{criteria} AS _point", f"bigint({weight}) AS _weight"),
        lambda small_df: extend_groups(
            small_df,
            groups.keys,
            dominator_weight,
            ["_point", "_weight"],
            f"{output_column} long",
        ),
        lambda large_df: join_on_point(
            large_df,
            _dominator_weights_across_cells(large_df, groups, output_column),
            groups.keys,
        ),
    ).drop("_point", "_weight")


def with_strength_fitness(
    df: DataFrame, by: Grouping, id_column: str, criteria: str = CONSTRAINED_CRITERIA
) -> DataFrame:
    """Add ``strength`` (number of rows dominated), ``raw_fitness`` (total strength of dominators) and ``fitness``.

    ``fitness`` is the raw fitness plus a density term of at most 0.5, so it is below 1 if and only if
    the row is non-dominated. Lower is better.
    """
    groups = Groups.of(df, by)

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        added_schema = "strength long, raw_fitness long, fitness double"
        return extend_groups(
            small_df,
            groups.keys,
            strength_scores,
            [criteria, "objectives"],
            added_schema,
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        density_df = with_density(
            _with_strengths(large_df, groups, criteria), groups, id_column, "fitness"
        )
        return density_df.withColumn("fitness", expr("raw_fitness + fitness"))

    return groups.split(df, process_small_groups, process_large_groups)


def with_net_strength(
    df: DataFrame, by: Grouping, id_column: str, criteria: str = CONSTRAINED_CRITERIA
) -> DataFrame:
    """Add ``raw_fitness``, ``undominated``, ``net_strength``, ``crowding`` and ``fitness`` (higher is better).

    Net strength is the total strength of the rows a row dominates minus that of its dominators. Dominated rows
    use it as their fitness and have a ``crowding`` of 0. Non-dominated rows use their crowding distance among
    the non-dominated rows.
    """
    groups = Groups.of(df, by)
    strengths_df = _with_strengths(df, groups, criteria)
    scored_df = with_dominator_weight(
        strengths_df, groups, negate_vector(criteria), "strength", "_gained"
    ).selectExpr(
        *df.columns,
        "raw_fitness",
        "raw_fitness = 0 AS undominated",
        "_gained - raw_fitness AS net_strength",
    )
    crowding_df = with_crowding(
        groups.pin(scored_df), groups.within("undominated"), id_column
    )
    added_columns = (
        "IF(undominated, crowding, 0) AS crowding",
        "IF(undominated, crowding, net_strength) AS fitness",
    )
    return crowding_df.selectExpr(*scored_df.columns, *added_columns)


def margin_dominance_counts(
    df: DataFrame, by: Grouping, id_column: str, factor: float = MARGIN_FACTOR
) -> DataFrame:
    """Count the other rows that each row dominates, and is dominated by, under a relative margin.

    A row with a smaller constraint shortfall always dominates. At equal shortfall, a row dominates if its
    objectives do after being divided by ``factor``, so two rows can dominate each other. ``n_beats_on_first``
    considers only the first objective.
    """
    groups = Groups.of(df, by)
    input_columns = ["shortfall", "objectives", "eased"]

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        added_schema = "n_beats long, n_beaten_by long, n_beats_on_first long"
        return extend_groups(
            small_df, groups.keys, margin_scores, input_columns, added_schema
        ).drop(*input_columns)

    prepared_df = df.selectExpr(
        id_column,
        *groups.keys,
        "greatest(-violation, 0D) AS shortfall",
        "objectives",
        f"{apply_margin('objectives', factor)} AS eased",
    )
    return groups.split(
        prepared_df,
        process_small_groups,
        lambda large_df: _margin_counts_across_cells(large_df, groups, id_column),
    )


def _margin_counts_across_cells(
    df: DataFrame, groups: Groups, id_column: str
) -> DataFrame:
    """Batch five dominance counts into one, with each row emitting a query and a reference vector per count."""
    # Prefixing a value and its negation restricts dominance to rows where that value is equal.
    vectors_df = df.selectExpr(
        "*",
        "concat(array(shortfall, -shortfall), objectives) AS plain",
        "concat(array(shortfall, -shortfall), eased) AS favoured",
    )
    queries = {
        "worse_off": ("array(-shortfall)", "array(-shortfall)"),
        "outdone": (negate_vector("favoured"), negate_vector("plain")),
        "better_off": ("array(shortfall)", "array(shortfall)"),
        "outdoing": ("plain", "favoured"),
        "behind": ("array(-eased[0])", "array(-objectives[0])"),
    }
    structs_sql = ", ".join(
        f"struct('{name}', {query_vector} AS vector, 0, int({dominates(reference_vector, query_vector)})), "
        f"struct('{name}', {reference_vector} AS vector, 1, 0)"
        for name, (query_vector, reference_vector) in queries.items()
    )
    unpivot_sql = f"inline(array({structs_sql})) AS (question, vector, counted, itself)"
    points_df = checkpoint(vectors_df.selectExpr(id_column, *groups.keys, unpivot_sql))
    return (
        with_dominator_weight(
            points_df, [*groups.keys, "question"], "vector", "counted", "n"
        )
        .filter("counted = 0")
        .groupBy(id_column, *groups.keys)
        .agg(
            *(
                expr(f"sum(n - itself) FILTER (WHERE question = '{name}') AS {name}")
                for name in queries
            )
        )
        .selectExpr(
            id_column,
            *groups.keys,
            "worse_off + outdone AS n_beats",
            "better_off + outdoing AS n_beaten_by",
            "behind AS n_beats_on_first",
        )
    )


def _with_strengths(df: DataFrame, groups: Groups, criteria: str) -> DataFrame:
    strengths_df = groups.pin(
        with_dominator_weight(df, groups, negate_vector(criteria), "1", "strength")
    )
    return groups.pin(
        with_dominator_weight(strengths_df, groups, criteria, "strength", "raw_fitness")
    )


def _dominator_weights_across_cells(
    points_df: DataFrame, groups: Groups, output_column: str
) -> DataFrame:
    def emit_dominators(cell, low, high, local_points, weights):
        def merge_duplicates(indices, projected):
            first_indices, inverse = distinct_rows(projected)
            return indices[first_indices], sum_weights_by_group(
                inverse, weights[indices]
            )

        targets, indices, merged_weights = project_onto_regions(
            local_points, low, high, merge_duplicates, skip=cell
        )
        return targets, local_points[indices], merged_weights

    def sum_dominator_weights(
        local_points, weights, part, remote_points, remote_weights
    ):
        local_totals = dominator_weight(local_points, weights) if part[0] == 0 else 0
        return local_points, local_totals + aggregate_dominators(
            local_points, remote_points, remote_weights, np.add
        )

    def sum_by_point(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(*groups.keys, "_point").agg(F.sum(column).alias(column))

    point_columns = ["_point", "_weight"]
    cells = CellPartitioning.of(sum_by_point(points_df, "_weight"), groups)
    messages = cells.send(
        emit_dominators, point_columns, "_point array<double>, _weight long"
    )
    input_columns = [*point_columns, "_part"], point_columns
    return sum_by_point(
        cells.receive(
            messages,
            sum_dominator_weights,
            input_columns,
            f"_point array<double>, {output_column} long",
        ),
        output_column,
    )
