"""Truncation of fronts of any size, exactly equivalent to removing one row at a time.

Each distributed pass removes a batch of rows that the sequential algorithm would provably also
remove. Once a front fits in a single task, the remaining rows are removed locally.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from strandfront.kernels.thinning import (
    FIRST_NEIGHBOR_COUNT,
    remove_densest,
    thin_by_crowding,
    thin_by_distances,
    unlink_crowded,
)
from strandfront.operators.crowding import with_crowding, with_adjacent_rows
from strandfront.operators.neighbors import with_neighbors
from strandfront.plans.groups import (
    Grouping,
    Groups,
    join_group_summary,
    grouping_keys,
    shrink_groups,
)
from strandfront.plans.limits import TASK_ROWS, TILE_ROWS
from strandfront.plans.lineage import checkpoint
from strandfront.plans.ordering import first_rows_per_vector, first_rows, numbered
from strandfront.plans.tasks import filter_groups


def truncate_by_crowding(
    df: DataFrame, by: Grouping, id_column: str, quota_column: str
) -> DataFrame:
    """Truncate each group to the size in ``quota_column``, repeatedly removing the row of lowest crowding distance.

    On ties, the row with the highest id is removed.
    """
    keys = grouping_keys(by)
    max_quota, max_boundary_rows = df.agg(
        F.max(quota_column), expr("2 * max(size(objectives))")
    ).first()
    max_group_size = max(
        TASK_ROWS(df.sparkSession), max_quota or 0, max_boundary_rows or 0
    )
    reduced_df = shrink_groups(
        df,
        keys,
        max_group_size,
        lambda remaining_df, groups: _crowding_truncation_pass(
            remaining_df, groups, id_column, max_quota
        ),
    )
    return filter_groups(
        reduced_df,
        keys,
        lambda points, quotas: thin_by_crowding(points, quotas[0]),
        ["objectives", quota_column],
        id_column,
    )


def truncate_by_density(
    df: DataFrame, by: Grouping, id_column: str, keep: int
) -> DataFrame:
    """Truncate each group to ``keep`` rows, repeatedly removing the row with the smallest neighbor distances.

    Sorted distance lists are compared lexicographically. On ties, the row with the lowest id is removed.
    """
    spark, keys = df.sparkSession, grouping_keys(by)
    tile_rows = TILE_ROWS(spark)
    n_neighbors, previous_count = FIRST_NEIGHBOR_COUNT, math.inf

    def run_truncation_pass(remaining_df: DataFrame, groups: Groups) -> DataFrame:
        nonlocal n_neighbors, previous_count
        row_count, largest_group_size = groups.oversized.agg(
            F.sum("_rows"), F.max("_rows")
        ).first()
        if previous_count - row_count <= tile_rows // 16:
            # The previous pass removed few rows because it hit ties that need more neighbors to break.
            n_neighbors = min(4 * n_neighbors, largest_group_size)
        previous_count = row_count
        return _density_truncation_pass(
            remaining_df, groups, id_column, keep, n_neighbors
        )

    deduplicated_df = _drop_excess_duplicates(df, keys, id_column, keep)
    reduced_df = shrink_groups(
        deduplicated_df, keys, max(keep, TASK_ROWS(spark)), run_truncation_pass
    )
    return filter_groups(
        reduced_df,
        keys,
        lambda points: thin_by_distances(points, keep),
        ["objectives"],
        id_column,
    )


def _crowding_truncation_pass(
    df: DataFrame, groups: Groups, id_column: str, keep: int
) -> DataFrame:
    """Truncate blocks of adjacent rows independently, stopping at the ``keep``-th largest crowding distance."""
    keys = list(groups.keys)
    scored_df = checkpoint(with_crowding(df, groups, id_column))
    thresholds_df = first_rows(
        scored_df, groups, [desc("crowding"), id_column], keep, "_stop"
    ).filter(f"_stop = {keep}")
    thresholds_df = thresholds_df.selectExpr(
        *keys, "crowding AS _stop_crowding", f"{id_column} AS _stop_id"
    )
    numbered_df = checkpoint(
        numbered(scored_df, groups, ["objectives", id_column], "_place")
    )
    neighbor_sql = f"struct({id_column} AS id, _value AS value, crowding)"
    adjacent_sql = "concat(_links.before, _links.after)"
    link_columns = {
        "_spans": "_links.span",
        "_link_ids": f"transform({adjacent_sql}, _other -> coalesce(_other.id, 0))",
        "_link_values": f"transform({adjacent_sql}, _other -> coalesce(_other.value, 0))",
        "_link_crowding": f"transform({adjacent_sql}, _other -> coalesce(_other.crowding, -1))",
    }
    blocks_df = with_adjacent_rows(
        numbered_df, groups, id_column, neighbor_sql, "crowding"
    ).selectExpr(
        *df.columns,
        f"_place div {groups.limit} AS _block",
        *(f"{sql} AS {name}" for name, sql in link_columns.items()),
    )
    input_columns = [
        id_column,
        "objectives",
        *link_columns,
        "_stop_crowding",
        "_stop_id",
    ]
    truncated_df = filter_groups(
        join_group_summary(blocks_df, thresholds_df, groups),
        [*keys, "_block"],
        _truncate_block,
        input_columns,
        id_column,
    )
    return truncated_df.select(*df.columns)


def _truncate_block(
    ids: np.ndarray,
    objectives: np.ndarray,
    spans: np.ndarray,
    link_ids: np.ndarray,
    link_values: np.ndarray,
    link_crowding: np.ndarray,
    stop_crowding: np.ndarray,
    stop_id: np.ndarray,
) -> np.ndarray:
    """Return a mask of the rows to keep in a block. Each row's links list its predecessors, then its successors."""
    n_rows, n_objectives = objectives.shape
    # Map ids to row indices. Each link outside the block gets an extra row, and missing links become -1.
    link_indices = np.searchsorted(ids, link_ids).clip(max=n_rows - 1)
    is_missing = link_crowding < 0
    is_external = ~is_missing & (ids[link_indices] != link_ids)
    link_indices[is_external] = n_rows + np.arange(is_external.sum())
    link_indices[is_missing] = -1
    return unlink_crowded(
        ids=np.append(ids, link_ids[is_external]),
        values=np.hstack(
            [objectives.T, np.tile(link_values[is_external], (n_objectives, 1))]
        ),
        before=link_indices.T[:n_objectives],
        after=link_indices.T[n_objectives:],
        spans=spans[0],
        outside=link_crowding[is_external],
        # Boundary points define the objective ranges, so only the task that sees the whole front may remove them.
        stop=min((stop_crowding[0], -int(stop_id[0])), (np.inf, -np.inf)),
    )


def _drop_excess_duplicates(
    df: DataFrame, keys: list[str], id_column: str, keep: int
) -> DataFrame:
    """Drop duplicate objective vectors, lowest id first, retaining only the copies needed to reach ``keep`` rows."""
    copies_df = checkpoint(
        first_rows_per_vector(df, keys, "objectives", [desc(id_column)], keep, "_copy")
    )
    copy_limits_df = (
        first_rows(copies_df, keys, ["_copy", id_column], keep)
        .groupBy(*keys)
        .agg(expr("max(_copy) AS _needed"))
    )
    return (
        join_group_summary(copies_df, copy_limits_df, keys)
        .filter("_copy <= _needed")
        .select(*df.columns)
    )


def _density_truncation_pass(
    df: DataFrame, groups: Groups, id_column: str, keep: int, n_neighbors: int
) -> DataFrame:
    """Remove rows from among the densest in one task per group, using ``n_neighbors`` nearest neighbors per row."""

    def mark_removed(ids, neighbor_ids, distances, ranks, group_size):
        last_index = ranks.argmax() if len(ids) < group_size[0] else None
        return ~remove_densest(
            ids,
            neighbor_ids,
            distances,
            group_size[0] <= n_neighbors,
            group_size[0] - keep,
            last_index,
        )

    row_keys = [*groups.keys, id_column]
    densest_df = groups.sized(
        _select_densest(
            df.select(*row_keys, "objectives"),
            list(groups.keys),
            id_column,
            n_neighbors,
        )
    )
    input_columns = [id_column, "neighbor_ids", "neighbor_distances", "_order", "_rows"]
    return df.join(
        filter_groups(densest_df, groups.keys, mark_removed, input_columns).select(
            *row_keys
        ),
        row_keys,
        "left_anti",
    )


def _select_densest(
    points_df: DataFrame, keys: list[str], id_column: str, n_neighbors: int
) -> DataFrame:
    """Return as many of the densest rows as fit in a tile, ranked in ``_order`` by ``n_neighbors`` nearest distances.

    Every row starts with a short neighbor list, which is extended only for the top rows and those tied with the cutoff.
    """
    spark = points_df.sparkSession
    candidates_df = points_df.withColumn("_contends", lit(True))
    k = FIRST_NEIGHBOR_COUNT
    max_rows = max(2, min(TASK_ROWS(spark), TILE_ROWS(spark) ** 2 // n_neighbors))
    while True:
        neighbors_df = checkpoint(
            with_neighbors(
                candidates_df, keys, id_column, min(k, n_neighbors), asking="_contends"
            )
        )
        densest_df = first_rows(
            neighbors_df, keys, ["neighbor_distances", id_column], max_rows, "_order"
        )
        if k >= n_neighbors:
            return densest_df
        cutoffs_df = densest_df.groupBy(*keys).agg(
            expr("max(neighbor_distances) AS _bar")
        )
        within_cutoff_df = (
            join_group_summary(neighbors_df, cutoffs_df, keys)
            .filter("neighbor_distances <= _bar")
            .select(*keys, id_column, "_contends")
        )
        candidates_df = points_df.join(within_cutoff_df, [*keys, id_column], "left")
        k = FIRST_NEIGHBOR_COUNT * k
