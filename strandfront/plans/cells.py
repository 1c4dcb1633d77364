"""Spatial partitioning for groups of points that are too large for one task.

A k-d tree is built from a sample of each group. Its leaves, called cells, partition the space, and
each cell is processed as one Spark group. Given the regions of all cells, a cell can determine which
other cells need its points and send each of them only the relevant ones.

A cell holds about ``max(limit, 8 * sqrt(n))`` of a group's ``n`` points. The second term keeps the
total size of the replicated region list below the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from strandfront.functions.draws import uniform
from strandfront.kernels.space import KdTree, locate
from strandfront.plans.groups import Groups
from strandfront.plans.lineage import checkpoint
from strandfront.plans.tasks import (
    Kernel,
    extend_cogroups,
    reduce_cogroups,
    reduce_groups,
    spread,
)

SAMPLES_PER_CELL = 48

_NODE_SCHEMA = (
    "_node long, _axis long, _cut double, _link long, _low array<double>, _high array<double>, "
    "_cells long, _packs long"
)


@dataclass(frozen=True)
class CellPartitioning:
    """The ``points`` of oversized groups, each assigned to a ``_cell``, and the ``regions`` of those cells.

    Cells are numbered so that no point is less than or equal, in every coordinate, to a point in a
    lower-numbered cell.
    """

    keys: list[str]
    points: DataFrame
    regions: DataFrame

    @classmethod
    def of(
        cls,
        points: DataFrame,
        groups: Groups,
        size_expr: str | None = None,
        carried: Sequence[str] = (),
        **tree_options: bool,
    ) -> CellPartitioning:
        """Partition rows consisting of the group keys, the ``_point`` vector and any extra numeric columns.

        Duplicates of a vector land in the same cell, so their number must be bounded. ``tree_options`` are passed
        to ``KdTree``: distance searches need ``compact`` cells, and ``aligned`` cells have fewer cross-cell
        dependencies. ``size_expr`` is a SQL expression for the target points per cell in the row's group, and
        overrides the group limit. Columns listed in ``carried`` may have any type and may contain nulls.
        """
        keys = list(groups.keys)
        cell_rows_expr = f"greatest({size_expr or groups.limit}, 8 * sqrt(_rows))"
        sized_df = groups.sized(points).selectExpr(
            "*",
            f"{cell_rows_expr} AS _cell_rows",
            f"ceil(_rows / {cell_rows_expr}) AS _packs",
        )
        trees = _build_partition_trees(
            sized_df.drop(*carried),
            keys,
            min(SAMPLES_PER_CELL, groups.limit),
            tree_options,
        )
        regions = trees.filter("_axis < 0").selectExpr(
            *keys, "_link AS _cell", "_low", "_high", "_cells"
        )
        return cls(
            keys,
            checkpoint(
                _assign_cells(sized_df, trees, keys, points.drop(*keys), carried)
            ),
            regions,
        )

    def region_copies(self) -> DataFrame:
        """Replicate each group's regions, identified by ``_region``, to every ``_cell`` in the group."""
        regions = self.regions.withColumnRenamed("_cell", "_region")
        return regions.withColumn("_cell", expr("explode(sequence(0L, _cells - 1))"))

    def send(
        self,
        kernel: Kernel,
        inputs: Sequence[str],
        message_ddl: str,
        regions_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``kernel`` on each cell to emit messages. In the result, ``_cell`` is the destination cell.

        ``kernel(cell, low, high, *inputs)`` receives the source cell ID and the bounds of all regions, indexed
        by cell ID. It returns the destination cell IDs followed by the columns in ``message_ddl``. Callers that
        already have the ``region_copies`` for the source cells can pass them as ``regions_df``.
        """

        def route_messages(cell, point, *arrays):
            *values, region, low, high = arrays
            if len(region) == 0:
                # The group was so small that no point was sampled, so its single cell covers the whole space.
                infinite_bound = np.full((1, point.shape[1]), np.inf)
                return kernel(0, -infinite_bound, infinite_bound, *values)
            order = np.argsort(region)
            return kernel(cell[0], low[order], high[order], *values)

        regions_df = self.region_copies() if regions_df is None else regions_df
        cogroup_inputs = ["_cell", "_point", *inputs], ["_region", "_low", "_high"]
        messages = reduce_cogroups(
            self.points,
            regions_df,
            [*self.keys, "_cell"],
            route_messages,
            cogroup_inputs,
            f"_to long, {message_ddl}",
        )
        return messages.drop("_cell").withColumnRenamed("_to", "_cell")

    def receive(
        self,
        messages: DataFrame,
        kernel: Kernel,
        inputs: tuple[Sequence[str], Sequence[str]],
        result_ddl: str,
    ) -> DataFrame:
        """Run ``kernel`` on each cell's points and its incoming messages, if any.

        A cell can receive far more messages than it has points. In that case the messages are salted into
        buckets and the kernel runs once per bucket, with the bucket ID in the points' ``_part`` column.
        """
        cell_keys = [*self.keys, "_cell"]
        messages = checkpoint(messages)
        message_groups = Groups.of(messages, cell_keys)
        replicated_points = message_groups.salted(self.points, "0").withColumn(
            "_part", expr("explode(sequence(0L, _parts - 1))")
        )
        salted_messages = message_groups.salted(messages, "_point")
        return reduce_cogroups(
            replicated_points,
            salted_messages,
            [*cell_keys, "_part"],
            kernel,
            inputs,
            result_ddl,
        ).drop("_part")


def join_on_point(
    df: DataFrame, results_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with the results computed for each distinct ``_point`` in each group.

    Adding a hash to the join key avoids slow vector comparisons during the sort. Adaptive query execution
    splits partitions that are skewed by a heavily duplicated vector.
    """
    left, right = (
        side.withColumn("_hash", xxhash64("_point")) for side in (df, results_df)
    )
    return left.join(right.hint("merge"), ["_hash", *keys, "_point"], how).drop("_hash")


def _build_partition_trees(
    sized_df: DataFrame,
    keys: list[str],
    samples_per_cell: int,
    tree_options: dict[str, bool],
) -> DataFrame:
    """Build a k-d tree from a sample of each group, returning one row per node."""

    def build_tree(sample, bucket_counts):
        tree = KdTree(sample, samples_per_cell, **tree_options)
        num_nodes = len(tree.axis)
        counts = np.full(num_nodes, len(tree.leaves)), np.full(
            num_nodes, bucket_counts[0]
        )
        return (
            np.arange(num_nodes),
            tree.axis,
            tree.cut,
            tree.link,
            *tree.regions(),
            *counts,
        )

    sample_df = sized_df.filter(
        f"{uniform(0, *sized_df.columns)} * _cell_rows < {samples_per_cell}"
    )
    return checkpoint(
        spread(
            reduce_groups(
                sample_df, keys, build_tree, ["_point", "_packs"], _NODE_SCHEMA
            ),
            *keys,
            "_node",
        )
    )


def _assign_cells(
    sized_df: DataFrame,
    trees: DataFrame,
    keys: list[str],
    payload_df: DataFrame,
    carried: Sequence[str],
) -> DataFrame:
    """Assign each point to a cell by hashing points into buckets (``_pack``) and replicating the tree to each."""
    payload_cols = payload_df.columns
    bucket_keys = [*keys, "_pack"]
    node_cols = ["_node", "_axis", "_cut", "_link"]

    def find_cells(points, node, axis, cut, link):
        order = np.argsort(node)
        return locate(points, axis[order], cut[order], link[order])

    def append_cell_ids(*arrays):
        values = arrays[: len(payload_cols)]
        tree = arrays[len(payload_cols) :]
        return *values, find_cells(values[payload_cols.index("_point")], *tree)

    bucketed_df = sized_df.withColumn("_pack", expr("pmod(xxhash64(_point), _packs)"))
    replicated_trees = trees.withColumn(
        "_pack", expr("explode(sequence(0L, _packs - 1))")
    )
    if carried:
        assigned_df = extend_cogroups(
            bucketed_df.select(*bucket_keys, *payload_cols),
            replicated_trees,
            bucket_keys,
            find_cells,
            (["_point"], node_cols),
            "_cell long",
        )
    else:
        assigned_df = reduce_cogroups(
            bucketed_df,
            replicated_trees,
            bucket_keys,
            append_cell_ids,
            (payload_cols, node_cols),
            f"{payload_df.schema.toDDL()}, _cell long",
        )
    return assigned_df.drop("_pack")
