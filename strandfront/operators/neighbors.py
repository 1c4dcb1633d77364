"""Neighbour searches: k-nearest neighbours in vector space, and adjacency on a toroidal grid."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from strandfront.arguments import require_positive
from strandfront.kernels.neighbors import (
    find_nearest_neighbors,
    knn_radius_bounds,
    find_boxes_within_radius,
    boundary_distances,
)
from strandfront.kernels.space import LeafBoxes, distinct_rows
from strandfront.plans.cells import CellPartitioning, join_on_point
from strandfront.plans.groups import Grouping, Groups
from strandfront.plans.lineage import checkpoint
from strandfront.plans.lookup import LookupTable
from strandfront.plans.ordering import first_rows_per_vector, numbered
from strandfront.plans.tasks import (
    extend_selected_rows,
    extend_cogroups,
    extend_groups,
    reduce_groups,
)

_LISTS = "neighbor_ids array<long>, neighbor_distances array<double>"

# Grid offsets as (rows down, columns to the right).
COMPASS = {
    "N": (-1, 0),
    "NE": (-1, 1),
    "E": (0, 1),
    "SE": (1, 1),
    "S": (1, 0),
    "SW": (1, -1),
    "W": (0, -1),
    "NW": (-1, -1),
}


def with_neighbors(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    count: int,
    vector: str = "objectives",
    apart: bool = False,
    asking: str = "true",
) -> DataFrame:
    """Add ``neighbor_ids`` and ``neighbor_distances``: each row's exact ``count`` nearest neighbours in its group.

    Neighbours are ordered by Euclidean distance, then id, and include the row itself. If ``apart`` is set,
    rows at distance 0 are excluded. The arrays are shorter if the group has too few rows. Only rows that
    match the predicate ``asking`` are queried and returned, but any row can be a neighbour.
    """
    require_positive(count=count)
    groups = Groups.of(df, by)

    def search(ids, points, is_query=slice(None)):
        indices, distances = find_nearest_neighbors(
            points[is_query], points, count, apart
        )
        return ids[indices], distances

    def search_query_rows(ids, points, is_query):
        order = np.argsort(ids)
        return ids[order][is_query[order]], *search(
            ids[order], points[order], is_query[order]
        )

    def search_small_groups(small_df: DataFrame) -> DataFrame:
        if asking == "true":
            return extend_groups(
                small_df, groups.keys, search, [id_column, "_point"], _LISTS, id_column
            )
        input_columns = [id_column, "_point", "_asks"]
        output_schema = f"{id_column} long, {_LISTS}"
        return small_df.join(
            reduce_groups(
                small_df, groups.keys, search_query_rows, input_columns, output_schema
            ),
            [*groups.keys, id_column],
        )

    points = df.selectExpr("*", f"{vector} AS _point", f"({asking}) IS TRUE AS _asks")
    neighbors_df = groups.split(
        points,
        search_small_groups,
        lambda large_df: _neighbors_across_cells(
            large_df, groups, id_column, count, apart
        ),
    )
    if not apart:
        return neighbors_df.select(*df.columns, "neighbor_ids", "neighbor_distances")
    return neighbors_df.selectExpr(
        *df.columns,
        "filter(neighbor_ids, (_id, _i) -> neighbor_distances[_i] > 0) AS neighbor_ids",
        "filter(neighbor_distances, _d -> _d > 0) AS neighbor_distances",
    )


def with_density(
    df: DataFrame, by: Grouping, id_column: str, output_column: str
) -> DataFrame:
    """Add the density 1 / (d + 2), where d is the objective distance to the nearest other row, or 0 if there is none."""
    return with_neighbors(df, by, id_column, 2).selectExpr(
        *df.columns,
        f"coalesce(1 / (get(neighbor_distances, 1) + 2), 0D) AS {output_column}",
    )


def nearest_members(
    df: DataFrame, members: LookupTable, id_column: str, vector: str = "objectives"
) -> DataFrame:
    """Return the ``member_id`` and ``distance`` of the nearest member for each id. Ties go to the lowest member id.

    The lookup table ``members`` has an id column and a vector column in addition to its join keys.
    """

    def find_nearest_member(ids, points, member_ids, member_points):
        order = np.argsort(member_ids)
        indices, distances = find_nearest_neighbors(points, member_points[order], 1)
        return ids, member_ids[order][indices[:, 0]], distances[:, 0]

    row_keys = [id_column, *members.on]
    nearest_df = members.meet(
        df,
        find_nearest_member,
        [id_column, vector],
        f"{id_column} long, member_id long, distance double",
    )
    if not members.whole:
        nearest_df = (
            nearest_df.groupBy(*row_keys)
            .agg(expr("min(struct(distance, member_id)) AS best"))
            .select(*row_keys, "best.*")
        )
    return nearest_df.select(*row_keys, "member_id", "distance")


def torus_neighbors(df: DataFrame, by: Grouping, id_column: str) -> DataFrame:
    """Return each row's 8 neighbours on a toroidal grid filled in id order, for groups whose size is a perfect square."""
    groups = Groups.of(df, by)
    keys = list(groups.keys)
    square_groups_df = (
        groups.with_totals(df.select(*keys, id_column), _size="count(*)")
        .withColumn("_side", expr("bigint(round(sqrt(_size)))"))
        .filter("_side * _side = _size")
    )
    indexed_df = numbered(square_groups_df, groups, [id_column], "_place")
    offsets_sql = ", ".join(
        f"struct('{direction}', {down}, {right})"
        for direction, (down, right) in COMPASS.items()
    )
    neighbor_positions_df = indexed_df.selectExpr(
        "*", f"inline(array({offsets_sql})) AS (direction, _down, _right)"
    ).selectExpr(
        *keys,
        id_column,
        "direction",
        "pmod(_place div _side + _down, _side) * _side + pmod(_place + _right, _side) AS _place",
    )
    neighbors_df = neighbor_positions_df.join(
        indexed_df.selectExpr(*keys, "_place", f"{id_column} AS neighbor_id"),
        [*keys, "_place"],
    )
    return neighbors_df.selectExpr(
        id_column, "direction", "neighbor_id", "length(direction) = 2 AS diagonal"
    )


def _neighbors_across_cells(
    points: DataFrame, groups: Groups, id_column: str, count: int, apart: bool
) -> DataFrame:
    """Find nearest neighbours in large groups by partitioning the rows into spatial cells.

    Rows keep all their columns, so those whose neighbours must all lie in their own cell get neighbour arrays that
    are never shuffled. Rows near a cell boundary, or with too many duplicates for one cell, are queried once per
    distinct vector.
    """

    def compute_search_radius(cell_points, is_query, is_skewed, low, high):
        # A group too small to be sampled has no region, and therefore no boundaries.
        boundary_distance = (
            boundary_distances(cell_points, low, high)
            if len(low)
            else np.full(len(cell_points), np.inf)
        )
        radius = knn_radius_bounds(
            cell_points, is_query, boundary_distance, count, apart
        )
        return radius, is_query & ~is_skewed & (radius < boundary_distance)

    def search_within_cell(ids, cell_points, is_interior):
        order = np.argsort(ids)
        indices, distances = find_nearest_neighbors(
            cell_points[is_interior], cell_points[order], count, apart
        )
        return ids[order][indices], distances

    vector_keys = [*groups.keys, "_point"]
    cell_keys = [*groups.keys, "_cell"]
    hashed_df = points.withColumn("_vector", xxhash64(*vector_keys))
    duplicate_groups = Groups.measure(
        hashed_df, ["_vector"], max(count, groups.limit // 4)
    )
    unskewed_df, skewed_df = (
        size_filter(hashed_df).drop("_vector")
        for size_filter in (duplicate_groups.small, duplicate_groups.large)
    )
    # Only the first `count` duplicates of a vector can be neighbours. The last of them is the query for the rest.
    representatives_df = duplicate_groups.pin(
        first_rows_per_vector(skewed_df, groups, "_point", [id_column], count, "_copy")
    )
    representatives_df = representatives_df.withColumns(
        {"_asks": expr(f"_asks OR _copy = {count}"), "_crowded": lit(True)}
    ).drop("_copy")
    candidates_df = unskewed_df.withColumn("_crowded", lit(False)).unionByName(
        representatives_df
    )
    cells = CellPartitioning.of(
        candidates_df,
        groups,
        carried=candidates_df.drop(*vector_keys, id_column).columns,
        compact=True,
    )

    input_columns = ["_point", "_asks", "_crowded"], ["_low", "_high"]
    radius_df = extend_cogroups(
        cells.points,
        cells.regions,
        cell_keys,
        compute_search_radius,
        input_columns,
        "_radius double, _inner boolean",
    )
    checkpointed_df = checkpoint(radius_df)
    interior_df = extend_selected_rows(
        checkpointed_df,
        cell_keys,
        search_within_cell,
        [id_column, "_point", "_inner"],
        _LISTS,
        "_inner",
    )
    boundary_df = checkpointed_df.filter("_asks AND NOT _inner")
    pending_df = (
        boundary_df.filter("NOT _crowded")
        .select(*points.columns)
        .unionByName(skewed_df.filter("_asks"))
    )
    neighbors_df = _merged_lists(
        _query_nearby_cells(cells, boundary_df, id_column, count, apart),
        vector_keys,
        count,
        apart,
    )
    joined_df = join_on_point(pending_df, neighbors_df, groups.keys)
    return joined_df.unionByName(interior_df.select(*joined_df.columns))


def _query_nearby_cells(
    cells: CellPartitioning,
    queries_df: DataFrame,
    id_column: str,
    count: int,
    apart: bool,
) -> DataFrame:
    """Return, for each distinct vector in ``queries_df``, its nearest neighbours in every cell within its ``_radius``."""

    def route_queries(cell, low, high, cell_points, radius):
        distinct_indices = distinct_rows(cell_points)[0]
        target_cells = []
        query_points = []
        for leaf_indices in LeafBoxes(cell_points[distinct_indices], compact=True).rows:
            row_indices = distinct_indices[leaf_indices]
            query_indices, cell_indices = find_boxes_within_radius(
                cell_points[row_indices], radius[row_indices], low, high
            )
            target_cells.append(cell_indices)
            query_points.append(cell_points[row_indices[query_indices]])
        return np.concatenate(target_cells), np.concatenate(query_points)

    def search_cell(ids, cell_points, query_points):
        order = np.argsort(ids)
        indices, distances = find_nearest_neighbors(
            query_points, cell_points[order], count, apart
        )
        return query_points, ids[order][indices], distances

    routed_df = replace(cells, points=queries_df).send(
        route_queries, ["_point", "_radius"], "_point array<double>"
    )
    return cells.receive(
        routed_df,
        search_cell,
        ([id_column, "_point"], ["_point"]),
        f"_point array<double>, {_LISTS}",
    )


def _merged_lists(
    answers: DataFrame, vector: list[str], count: int, apart: bool
) -> DataFrame:
    """Merge each vector's per-cell neighbour arrays into its ``count`` nearest. A single array needs no sorting."""
    entry_sql = f"struct({apart} AND gap = 0 AS unfit, gap, id)"
    merged_sql = f"slice(sort_array(zip_with(flatten(found.gaps), flatten(found.ids), (gap, id) -> {entry_sql})), 1, {count})"
    return (
        answers.withColumn("_hash", xxhash64("_point"))
        .repartition("_hash")
        .groupBy("_hash", *vector)
        .agg(
            expr(
                "collect_list(struct(neighbor_ids AS ids, neighbor_distances AS gaps)) AS found"
            )
        )
        .withColumn("merged", expr(f"IF(size(found) > 1, {merged_sql}, NULL)"))
        .selectExpr(
            *vector,
            "coalesce(merged.id, found[0].ids) AS neighbor_ids",
            "coalesce(merged.gap, found[0].gaps) AS neighbor_distances",
        )
    )
