"""Skyline (Pareto front) queries, which return the non-dominated rows of each group."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from strandfront.functions.dominance import CONSTRAINED_CRITERIA
from strandfront.kernels.dominance import (
    aggregate_dominators,
    select_top_fronts,
    undominated,
)
from strandfront.kernels.space import project_onto_regions
from strandfront.plans.arrays import split_by_keys, to_numpy
from strandfront.plans.cells import CellPartitioning, join_on_point
from strandfront.plans.groups import Grouping, Groups, grouping_keys
from strandfront.plans.limits import TASK_ROWS, TILE_ROWS
from strandfront.plans.lineage import checkpoint, store
from strandfront.plans.tasks import filter_groups, spread
from strandfront.plans.tiles import TILE_KEYS, replicate_to_tiles

DominanceRule = Callable[[Column, Column], Column]

# Pruning continues while each pass retains at most this fraction of the rows.
_PRUNING_THRESHOLD = 0.7


def skyline(
    df: DataFrame, by: Grouping, criteria: str = CONSTRAINED_CRITERIA
) -> DataFrame:
    """Return the rows whose ``criteria`` vector is non-dominated in their group, keeping duplicate vectors.

    Each scan task first drops locally dominated rows to minimize the shuffle. Groups that are still too
    large for one task are partitioned into spatial cells, so the skyline itself can be any size.
    """
    keys = grouping_keys(by)
    points_df = df.withColumn("_point", expr(criteria))
    if isinstance(by, Groups) and by.oversized is None:
        groups = by
    else:
        points_df = checkpoint(local_skylines(points_df, keys))
        groups = Groups.among(points_df, points_df.count(), keys)
    return groups.split(
        points_df,
        lambda small_df: filter_groups(small_df, keys, undominated, ["_point"]),
        lambda large_df: _skyline_across_cells(large_df, groups),
    ).drop("_point")


def skyline_by_rule(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    dominates: DominanceRule,
    transitive: bool = False,
) -> DataFrame:
    """Compute the skyline under a custom rule, where ``dominates(a, b)`` receives two different rows as structs.

    If the rule is ``transitive`` and no two rows dominate each other, dominated rows can be dropped early. Large
    groups are then pruned within salted partitions for as long as that is effective, and only the remaining rows are
    compared tile by tile. Otherwise no comparison can be skipped. Prefer ``skyline`` if the rule can be expressed
    as criteria.
    """
    groups = Groups.of(df, by, TILE_ROWS)
    row_count = math.inf
    while transitive and groups.oversized is not None:
        previous_count = row_count
        row_count = groups.oversized.agg(F.sum("_rows")).first()[0]
        if row_count > _PRUNING_THRESHOLD * previous_count:
            break
        partitioned_df = groups.salted(df, f"{id_column}, {row_count}")
        df = store(
            _join_on_dominance(
                partitioned_df,
                partitioned_df,
                [*groups.keys, "_part"],
                id_column,
                dominates,
                "anti",
            ).select(*df.columns)
        )
        groups = groups.remeasured(df)
    if groups.oversized is None:
        return _join_on_dominance(
            df, df, list(groups.keys), id_column, dominates, "anti"
        )
    salted_df = groups.salted(df, id_column)
    row_keys = [*groups.keys, id_column]
    dominated_df = _join_on_dominance(
        *replicate_to_tiles(salted_df, salted_df),
        [*groups.keys, *TILE_KEYS],
        id_column,
        dominates,
        "semi",
    )
    return df.join(
        dominated_df.select(*row_keys).distinct(), row_keys, "left_anti"
    ).select(*df.columns)


def _join_on_dominance(
    df: DataFrame,
    other_df: DataFrame,
    join_keys: list[str],
    id_column: str,
    dominates: DominanceRule,
    how: str,
) -> DataFrame:
    """Return the rows that are ("semi") or are not ("anti") dominated by an ``other_df`` row with the same join keys.

    Both join types short-circuit on the first match.
    """
    left_df, right_df = (
        spread(side_df, *join_keys).select(
            *(col(key).alias(f"{name}_{key}") for key in join_keys),
            struct("*").alias(name),
        )
        for side_df, name in ((df, "own"), (other_df, "rival"))
    )
    join_conditions = [expr(f"own_{key} = rival_{key}") for key in join_keys] + [
        expr(f"own.{id_column} != rival.{id_column}")
    ]
    return left_df.join(
        right_df.hint("merge"),
        [*join_conditions, dominates(col("rival"), col("own"))],
        how,
    ).select("own.*")


def local_skylines(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose ``_point`` is dominated within the same chunk of a partition, without a shuffle."""
    buffer_limit = TASK_ROWS(points_df.sparkSession)

    def drop_dominated(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in split_by_keys(pa.Table.from_batches(batches), keys):
            yield from group.filter(
                undominated(*to_numpy(group, ["_point"]))
            ).to_batches()

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_limit:
                yield from drop_dominated(buffer)
                buffer = []
        if buffer:
            yield from drop_dominated(buffer)

    return points_df.mapInArrow(prune_partition, points_df.schema)


def _skyline_across_cells(points_df: DataFrame, groups: Groups) -> DataFrame:
    def emit_dominators(cell, low, high, local_points):
        local_points = local_points[undominated(local_points)]
        targets, indices = project_onto_regions(
            local_points,
            low,
            high,
            lambda indices, projected: (indices[select_top_fronts(projected)],),
            skip=cell,
        )
        return targets, local_points[indices]

    def find_dominated(local_points, remote_points):
        dominated_by_remote = (
            aggregate_dominators(
                local_points,
                remote_points,
                np.ones(len(remote_points), np.int8),
                np.maximum,
            )
            > 0
        )
        return local_points[dominated_by_remote | ~undominated(local_points)]

    cells = CellPartitioning.of(
        points_df.select(*groups.keys, "_point").distinct(), groups
    )
    messages = cells.send(emit_dominators, ["_point"], "_point array<double>")
    dominated_df = cells.receive(
        messages, find_dominated, (["_point"], ["_point"]), "_point array<double>"
    )
    return join_on_point(points_df, dominated_df, groups.keys, "left_anti")
