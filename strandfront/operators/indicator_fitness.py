"""Indicator-based fitness from pairwise hypervolume differences between solutions; lower is better.

Each row's fitness has a term for every other row, so an all-pairs pass is unavoidable. The pass is partitioned into
tiles of bounded size, and the terms are never materialized as rows. The maximum difference, which scales the terms,
is found by branch and bound instead. See ``kernels.loads`` for how the fitness sums (``_load``) are represented.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from strandfront.arguments import require_positive
from strandfront.functions.dominance import CONSTRAINED_CRITERIA
from strandfront.kernels.loads import (
    Rivals,
    FitnessScale,
    indicator_survivors,
    max_hypervolume_difference,
    population_fitness,
    remove_most_loaded,
    hypervolume_difference_bounds,
)
from strandfront.kernels.space import row_slices
from strandfront.operators.extremes import with_objective_bounds
from strandfront.plans.cells import CellPartitioning
from strandfront.plans.groups import Grouping, Groups, join_group_summary, shrink_groups
from strandfront.plans.limits import TASK_ROWS, TILE_ROWS
from strandfront.plans.lineage import checkpoint
from strandfront.plans.ordering import numbered
from strandfront.plans.tasks import (
    Kernel,
    extend_groups,
    filter_groups,
    reduce_cogroups,
    reduce_groups,
)
from strandfront.plans.tiles import TILE_KEYS, replicate_to_tiles

_VECTOR_COLUMNS = ["_scaled", "_criteria"]
_SCALE_COLUMNS = ["_largest", "_bits"]
_FITNESS_COLUMNS = [*_VECTOR_COLUMNS, *_SCALE_COLUMNS, "_load"]
# Per-pass budget for the task that selects a group's next removals: at most this many tiles' worth of terms.
_TILES_PER_PASS = 64


def with_indicator_fitness(
    df: DataFrame, by: Grouping, id_column: str, criteria: str = CONSTRAINED_CRITERIA
) -> DataFrame:
    """Add ``fitness``: the sum over all other rows of exp(-difference / (0.05 * maximum difference))."""
    groups = Groups.of(df, by, TILE_ROWS)
    row_keys = [*groups.keys, id_column]

    def sum_terms(ids, targets, scale, source_ids, sources):
        slices = row_slices(len(sources), len(targets))
        terms = (
            sources[chunk].terms(targets, scale.largest)
            * (source_ids[chunk, None] != ids)
            for chunk in slices
        )
        return ids, sum((chunk.sum(axis=0) for chunk in terms), np.zeros(len(ids)))

    def score_large_groups(large_df: DataFrame) -> DataFrame:
        salted_df = groups.salted(
            _with_scale(large_df, groups, id_column, criteria), id_column
        )
        partial_sums = _map_tiles(
            salted_df, salted_df, groups, id_column, sum_terms, "fitness double"
        )
        return large_df.join(
            partial_sums.groupBy(*row_keys).agg(expr("sum(fitness) AS fitness")),
            row_keys,
        )

    def score_small_groups(small_df: DataFrame) -> DataFrame:
        return extend_groups(
            small_df,
            groups.keys,
            population_fitness,
            [criteria, "objectives"],
            "fitness double",
        )

    return groups.split(df, score_small_groups, score_large_groups)


def select_by_indicator(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    keep: int,
    criteria: str = CONSTRAINED_CRITERIA,
) -> DataFrame:
    """Truncate each group to ``keep`` rows by repeatedly removing the row with the highest fitness.

    On ties, the lowest id is removed. Fitness is updated after each removal, but the scaling of the full group is kept.
    Groups larger than one tile are truncated in passes: a single task selects removals within a work budget, and
    their terms are then subtracted from all other rows, tile by tile.
    """
    require_positive(keep=keep)
    groups = Groups.of(df, by, TILE_ROWS)

    def select_survivors(criteria, objectives):
        return indicator_survivors(criteria, objectives, keep)

    def select_final_survivors(scaled, criteria, max_diff, bits, sums):
        return remove_most_loaded(
            Rivals.of(scaled, criteria),
            sums.T,
            FitnessScale(max_diff[0], bits[0]),
            len(sums) - keep,
        )

    def run_removal_pass(current_df: DataFrame, current_groups: Groups) -> DataFrame:
        removed_df = _next_removals(current_df, current_groups, id_column, keep)
        remaining_df = current_df.join(
            removed_df.select(*current_groups.keys, id_column),
            [*current_groups.keys, id_column],
            "left_anti",
        )
        # The removed rows fit in one task, so they form a single partition, paired with every partition of the rest.
        targets = current_groups.salted(remaining_df, id_column, TILE_ROWS).withColumn(
            "_parts", expr("1L")
        )
        sources = current_groups.salted(removed_df, id_column, TILE_ROWS).withColumn(
            "_part", expr("0L")
        )
        return _update_fitness_sums(targets, "-", sources, current_groups, id_column)

    def truncate_large_groups(large_df: DataFrame) -> DataFrame:
        initial_df = _with_scale(large_df, groups, id_column, criteria).withColumn(
            "_load", expr("array(0L, 0L)")
        )
        salted_df = groups.salted(initial_df, id_column)
        scored_df = _update_fitness_sums(salted_df, "+", salted_df, groups, id_column)
        truncated_df = shrink_groups(
            scored_df, groups.keys, max(keep, groups.limit), run_removal_pass
        )
        return filter_groups(
            truncated_df,
            groups.keys,
            select_final_survivors,
            _FITNESS_COLUMNS,
            id_column,
        ).select(*large_df.columns)

    return groups.split(
        df,
        lambda small_df: filter_groups(
            small_df, groups.keys, select_survivors, [criteria, "objectives"], id_column
        ),
        truncate_large_groups,
    )


def _with_scale(
    df: DataFrame, groups: Groups, id_column: str, criteria: str
) -> DataFrame:
    """Add ``_criteria``, ``_scaled`` (objectives normalized to [0, 0.5]) and the group's ``FitnessScale`` columns."""

    def max_within_partition(scaled, criteria):
        return ([max_hypervolume_difference(scaled, criteria, scaled, criteria)],)

    def max_per_group(partial_maxima: DataFrame) -> DataFrame:
        return partial_maxima.groupBy(*groups.keys).agg(
            expr("max(_largest) AS _largest")
        )

    normalized_expr = "try_divide(_x / 2 - _low[_i] / 2, _high[_i] / 2 - _low[_i] / 2)"
    vector_exprs = (
        f"transform(objectives, (_x, _i) -> coalesce({normalized_expr} / 2, 0D)) AS _scaled",
        f"{criteria} AS _criteria",
    )
    sized_df = groups.sized(with_objective_bounds(df, groups))
    points = checkpoint(
        sized_df.selectExpr(
            *df.columns,
            *vector_exprs,
            f"{FitnessScale.ROOM_BITS}L - length(bin(_rows)) AS _bits",
        )
    )
    task_groups = Groups.of(points, groups)
    salted_df = task_groups.salted(points, id_column)
    max_diffs = max_per_group(
        reduce_groups(
            salted_df,
            [*groups.keys, "_part"],
            max_within_partition,
            _VECTOR_COLUMNS,
            "_largest double",
        )
    )
    if task_groups.oversized is not None:
        max_diffs = checkpoint(max_diffs)
        max_diffs = max_per_group(
            max_diffs.union(
                _refine_max_difference(
                    join_group_summary(
                        task_groups.large(points), max_diffs, task_groups
                    ),
                    task_groups,
                )
            )
        )
    return join_group_summary(points, max_diffs, task_groups)


def _refine_max_difference(points: DataFrame, groups: Groups) -> DataFrame:
    """Refine the ``_largest`` difference found within random partitions. Cells receive only rows that could raise it."""

    def route_candidates(cell, low, high, cell_points, width, known_max):
        candidate_cells = np.flatnonzero(
            hypervolume_difference_bounds(
                cell_points.min(axis=0, keepdims=True), low, high, width[0]
            )[0]
            > known_max[0]
        )
        rows, targets = np.nonzero(
            hypervolume_difference_bounds(
                cell_points, low[candidate_cells], high[candidate_cells], width[0]
            )
            > known_max[0]
        )
        return candidate_cells[targets], cell_points[rows]

    def search_cell(cell_points, width, known_max, candidates):
        operands = (
            vectors
            for side in (candidates, cell_points)
            for vectors in np.hsplit(side, width[:1])
        )
        return (
            ([max_hypervolume_difference(*operands, known_max[0])],)
            if len(candidates)
            else None
        )

    def compute_bounding_box(cell_points):
        return cell_points.min(axis=0, keepdims=True), cell_points.max(
            axis=0, keepdims=True
        )

    point_exprs = (
        "concat(_scaled, _criteria) AS _point",
        "size(_scaled) AS _width",
        "_largest",
    )
    cells = CellPartitioning.of(
        points.selectExpr(*groups.keys, *point_exprs).distinct(), groups
    )
    cell_keys = [*groups.keys, "_cell"]
    bounding_boxes = reduce_groups(
        cells.points,
        cell_keys,
        compute_bounding_box,
        ["_point"],
        "_low array<double>, _high array<double>",
    )
    cells = replace(
        cells,
        regions=cells.regions.drop("_low", "_high").join(bounding_boxes, cell_keys),
    )
    input_columns = ["_point", "_width", "_largest"]
    candidates_df = cells.send(route_candidates, input_columns, "_point array<double>")
    return cells.receive(
        candidates_df, search_cell, (input_columns, ["_point"]), "_largest double"
    ).select(*groups.keys, "_largest")


def _map_tiles(
    targets: DataFrame,
    sources: DataFrame,
    groups: Groups,
    id_column: str,
    kernel: Kernel,
    output_schema: str,
) -> DataFrame:
    """Call ``kernel(ids, targets, scale, source_ids, sources)`` for every tile of two salted DataFrames."""

    def process_tile(
        ids, scaled, criteria, max_diff, bits, source_ids, *source_vectors
    ):
        tile_targets = Rivals.of(scaled, criteria)
        tile_sources = (
            Rivals.of(*source_vectors) if len(source_ids) else tile_targets[:0]
        )
        return kernel(
            ids,
            tile_targets,
            FitnessScale(max_diff[0], bits[0]),
            source_ids,
            tile_sources,
        )

    input_columns = [id_column, *_VECTOR_COLUMNS, *_SCALE_COLUMNS], [
        id_column,
        *_VECTOR_COLUMNS,
    ]
    tile_keys = [*groups.keys, *TILE_KEYS]
    return reduce_cogroups(
        *replicate_to_tiles(targets, sources),
        tile_keys,
        process_tile,
        input_columns,
        f"{id_column} long, {output_schema}",
    )


def _update_fitness_sums(
    targets: DataFrame, sign: str, sources: DataFrame, groups: Groups, id_column: str
) -> DataFrame:
    """Add the sources' fitness terms to each target's ``_load``, or subtract them, depending on ``sign``."""

    def sum_terms(ids, targets, scale, source_ids, sources):
        return ids, *scale.loads(sources, targets)

    row_keys = [*groups.keys, id_column]
    partial_sums = _map_tiles(
        targets, sources, groups, id_column, sum_terms, "_upper long, _lower long"
    )
    deltas = partial_sums.groupBy(*row_keys).agg(
        expr(f"{sign}sum(_upper) AS _upper"), expr(f"{sign}sum(_lower) AS _lower")
    )
    low_word = "(_load[1] + _lower)"
    sum_with_carry = f"array(_load[0] + _upper + shiftright({low_word}, int(_bits)), pmod({low_word}, shiftleft(1L, int(_bits))))"
    return (
        targets.join(deltas, row_keys)
        .withColumn("_load", expr(sum_with_carry))
        .drop("_upper", "_lower", "_part", "_parts")
    )


def _next_removals(
    df: DataFrame, groups: Groups, id_column: str, keep: int
) -> DataFrame:
    """Return the next rows to remove, selected by one task per group that tracks the top candidates' fitness sums.

    The last candidate also represents its duplicates; the other rows ranked below it provide a bound.
    """
    max_candidates = TASK_ROWS(df.sparkSession)
    term_budget = _TILES_PER_PASS * TILE_ROWS(df.sparkSession) ** 2
    task_groups = Groups.of(df, groups)
    no_bound = "array(-1L, 0L)"

    def compute_removal_mask(
        scaled, criteria, max_diff, bits, sums, is_representative, bound, group_size
    ):
        limits = (
            group_size[0] - keep,
            term_budget,
            tuple(bound[0]),
            is_representative.argmax() if len(sums) < group_size[0] else None,
        )
        return ~remove_most_loaded(
            Rivals.of(scaled, criteria),
            sums.T,
            FitnessScale(max_diff[0], bits[0]),
            *limits,
        )

    def select_top_candidates(large_df: DataFrame) -> DataFrame:
        ranked_df = checkpoint(
            numbered(large_df, task_groups, [desc("_load"), id_column], "_place")
        )
        vectors_expr = "struct(_scaled, _criteria)"
        marked_df = task_groups.with_totals(
            ranked_df,
            _stand_in=f"max(IF(_place = {max_candidates}, {vectors_expr}, NULL))",
        )
        below_cutoff = f"_place > {max_candidates} AND {vectors_expr} != _stand_in"
        bounded_df = task_groups.with_totals(
            marked_df, _bound=f"max(IF({below_cutoff}, _load, {no_bound}))"
        )
        return bounded_df.filter(f"_place <= {max_candidates}").selectExpr(
            *df.columns, f"_place = {max_candidates} AS _stands_in", "_bound"
        )

    def select_all_candidates(small_df: DataFrame) -> DataFrame:
        return small_df.selectExpr("*", "false AS _stands_in", f"{no_bound} AS _bound")

    candidates_df = groups.sized(
        task_groups.split(df, select_all_candidates, select_top_candidates)
    )
    input_columns = [*_FITNESS_COLUMNS, "_stands_in", "_bound", "_rows"]
    return checkpoint(
        filter_groups(
            candidates_df, groups.keys, compute_removal_mask, input_columns, id_column
        ).select(*df.columns)
    )
