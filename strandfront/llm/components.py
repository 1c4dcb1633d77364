"""Connected components of a graph with integer node ids that may be too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline

from strandfront.plans.limits import TASK_ROWS
from strandfront.plans.lineage import with_join_hint, checkpoint

LINK_SCHEMA = "node long, parent long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``parent``, the smallest node in its component. That root node has no row of its own.

    ``edges_df`` has the same columns, with ``parent`` as the smaller endpoint. Each iteration hooks every node to
    its smallest neighbour, halves the paths to the roots and moves the other edges towards them (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). High-degree nodes only go through
    partial aggregations and joins that Spark can split, so neither a component nor a node's edges must fit in a task.
    """
    while True:
        edges_df = checkpoint(_contract_edges_locally(edges_df.distinct()))
        endpoints_df = edges_df.select(
            inline(
                expr(
                    "array((node, parent), (parent AS node, CAST(NULL AS long) AS parent))"
                )
            )
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("least"), count("*").alias("degree")
        )
        # At convergence each component is a star: every node is either a root or a leaf with a single edge.
        internal_nodes_df = checkpoint(
            nodes_df.filter("least IS NOT NULL AND degree > 1").drop("degree")
        )
        num_internal_nodes = internal_nodes_df.count()
        if not num_internal_nodes:
            return edges_df
        internal_nodes_df = with_join_hint(internal_nodes_df, num_internal_nodes)
        joined_df = edges_df.join(internal_nodes_df, "node", "left").join(
            internal_nodes_df.toDF("parent", "grandparent"), "parent", "left"
        )
        rewired_df = joined_df.selectExpr(
            "IF(least < parent, least, node) AS one",
            "coalesce(grandparent, parent) AS other",
        )
        edges_df = rewired_df.filter("one != other").selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        )


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], ["node", "parent"])


def _contract_edges_locally(edges_df: DataFrame) -> DataFrame:
    """Apply ``compute_star_edges`` to bounded chunks of each partition, saving iterations without a shuffle."""
    max_edges = TASK_ROWS(edges_df.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack([edge_buffer, batch.columns])
            while edge_buffer.shape[1] >= max_edges:
                yield compute_star_edges(*edge_buffer[:, :max_edges])
                edge_buffer = edge_buffer[:, max_edges:]
        yield compute_star_edges(*edge_buffer)

    return edges_df.mapInArrow(contract_partition, LINK_SCHEMA)
