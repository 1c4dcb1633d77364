"""Build the prefix trie of a chat log by aggregating conversations bottom-up, from their last turn to the root.

Aggregation starts at the maximum depth. At each depth, the conversations that end there are combined with the
partial aggregates from the level below, equal prefixes are merged into one node, and each node's totals are
propagated to its parent. A node therefore has the final totals of its subtree as soon as it is emitted.

Subtrees are independent, so any subtree that fits in a task is aggregated there across all depths in one pass. Only
the *heavy* nodes above them, such as a common opening turn, are deferred to the next round, with a Spark aggregation
merging the partial totals of each. The number of rounds is logarithmic in the log size, plus one for every task's
worth of turns in the longest conversation. Turns are shuffled as 128-bit hashes rather than as text.

The log must have the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Rows with a null
``conv_id`` are dropped. A null role or text is treated as empty, and a text of any length is a single turn. Turns are
ordered by number (nulls first), then by role and text. Duplicate rows count as separate turns.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    unhex,
    when,
    xxhash64,
)

from strandfront.functions.draws import uniform
from strandfront.llm.columns import text_or_empty
from strandfront.llm.streams import map_rows
from strandfront.plans.arrays import OutputSchema, to_numpy, whole_groups
from strandfront.plans.groups import Groups, join_group_summary
from strandfront.plans.lineage import broadcast_if_small, checkpoint, store
from strandfront.plans.ordering import numbered, with_window_columns, xor_before
from strandfront.plans.tasks import partition_by_group

TOTALS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
_CONVS, _ENDS, _CHILDREN, _LEAVES, _SAVED = range(len(TOTALS))
# A path has one row per node from the root down to depth ``reach``, and carries the partial totals for that last node.
_PATH = ["conv_id", "depth", "node", "parent", "turn_key", "size"]
_LANES = ("high", "low")
# IDs that differ only in this many low bits are serialized by the same task.
_ID_BLOCK_BITS = 16


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to the ``node`` where it ends.

    A node is a distinct prefix of ``depth`` turns, and its members are the conversations that start with that
    prefix. The root is the empty prefix. Each node has these columns:

    - ``node`` and ``parent``: binary node keys; the root's parent is null;
    - ``conv_id`` and ``parent_conv_id``: the minimum member ID of the node and of its parent;
    - ``n_convs`` and ``n_ends``: the number of members, and the number that end at this node;
    - ``n_children`` and ``n_leaves``: the number of children, and of leaves in its subtree (itself included);
    - ``saved_tokens``: the total size of the turns in its subtree that prefix sharing avoids storing or recomputing;
    - ``turn_key``: a hash of its last turn.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, log: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text``: the log with shared prefixes deduplicated."""
        turns = (
            _select_turns(log)
            .select(_turn_key(), "role", "text")
            .dropDuplicates(["turn_key"])
        )
        return join_group_summary(self.nodes, turns, ["turn_key"], "left").drop(
            "turn_key"
        )

    def ending_digests(self) -> DataFrame:
        """Return ``ends_sha256`` for each ``node`` where conversations end: a digest of their sorted, comma-joined IDs.

        The IDs of a heavily duplicated conversation are sorted and serialized in parallel. SHA-256 digests cannot
        be merged from partial results, so a single task then streams those bytes through the hash.
        """

        def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
            for node, node_rows in groupby(rows, itemgetter(0)):
                digest = hashlib.sha256()
                for i, (_, ids) in enumerate(node_rows):
                    digest.update(b"," + ids if i else ids)
                yield node, digest.hexdigest()

        blocks = self.endings.groupBy(
            "node", shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
        )
        id_chunks = blocks.agg(
            expr("binary(array_join(sort_array(collect_list(conv_id)), ',')) AS ids")
        )
        sorted_chunks = partition_by_group(id_chunks, ["node"], "block").select(
            "node", "ids"
        )
        return map_rows(
            sorted_chunks, compute_digests, "node binary, ends_sha256 string"
        )


def build_prefix_trie(
    log: DataFrame, conversations: DataFrame | None = None, size: Column | None = None
) -> PrefixTrie:
    """Build the prefix trie of a chat log. If there are no conversations, the trie has no nodes, not even a root.

    ``conversations`` optionally supplies additional ``conv_id`` values; those without turns end at the root.
    ``size`` is an expression over ``role`` and ``text`` for a turn's size; it defaults to the text length in code points.
    """
    paths, groups = _build_full_paths(
        log, conversations, length("text") if size is None else size
    )
    endings = paths.filter("depth = reach").select("conv_id", "node")
    nodes_by_round = []
    while not (heavy_nodes := _find_heavy_nodes(paths, groups.limit)).isEmpty():
        flagged_paths = join_group_summary(paths, heavy_nodes, ["node"], "left")
        nodes_by_round.append(
            _aggregate_subtrees(flagged_paths.filter("crowded IS NULL"), groups)
        )
        paths = _regroup_by_heavy_node(
            flagged_paths.filter("crowded"), nodes_by_round[-1]
        )
    nodes_by_round.append(_aggregate_subtrees(paths, groups))
    return PrefixTrie(_link_subtree_roots(nodes_by_round), endings)


def _select_turns(log: DataFrame) -> DataFrame:
    text_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    return log.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"), "turn", *text_columns
    )


def _turn_key() -> Column:
    return expr(
        "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS turn_key"
    )


def _build_full_paths(
    log: DataFrame, conversations: DataFrame | None, size: Column
) -> tuple[DataFrame, Groups]:
    """Return the full path of every conversation, and the ``Groups`` holding the conversation lengths."""
    # The text is only needed as a sort tiebreaker when a turn number is duplicated.
    turns = _select_turns(log).withColumns(
        {"slot": xxhash64("conv_id", "turn"), "copy": monotonically_increasing_id()}
    )
    turns = join_group_summary(
        turns, turns.groupBy("slot").count().filter("count > 1"), ["slot"], "left"
    )
    tiebreaker = expr("IF(count > 1, struct(role, text, copy), NULL) AS tie")
    path_rows = turns.select(
        "conv_id",
        lit(True).alias("spoken"),
        "turn",
        tiebreaker,
        _turn_key(),
        size.alias("size"),
    )
    conv_ids = _select_turns(log).select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(col("conv_id").cast("long")).dropna()
        )
    roots = conv_ids.distinct().selectExpr(
        "conv_id", "false AS spoken", "X'' AS turn_key", "0L AS size"
    )
    path_rows = store(path_rows.unionByName(roots, allowMissingColumns=True))

    # Each turn is hashed with its depth, so the running XOR of the hashes identifies an ordered prefix.
    groups = Groups.of(path_rows, ["conv_id"])
    with_depth = numbered(path_rows, groups, ["spoken", "turn", "tie"], "depth").drop(
        "tie"
    )
    turn_hash = {lane: f"xxhash64('{lane}', depth, turn_key)" for lane in _LANES}
    hashed = with_window_columns(
        groups.pin(with_depth),
        groups,
        ["depth"],
        **{lane: xor_before(turn_hash[lane]) for lane in _LANES},
    )
    paths = groups.with_totals(hashed, reach="max(depth)").withColumns(
        {
            "node": _node_key_from_hashes(
                *(f"{lane} ^ {turn_hash[lane]}" for lane in _LANES)
            ),
            "parent": when(col("depth") > 0, _node_key_from_hashes(*_LANES)),
            **{
                name: lit(int(name in ("n_convs", "n_ends"))).cast("long")
                for name in TOTALS
            },
        }
    )
    return store(paths.select(*_PATH, "reach", *TOTALS)), groups


def _node_key_from_hashes(*hash_exprs: str) -> Column:
    return unhex(
        concat(*(expr(f"lpad(hex({hash_expr}), 16, '0')") for hash_expr in hash_exprs))
    )


def _find_heavy_nodes(paths: DataFrame, max_rows: int) -> DataFrame:
    """Return the nodes whose subtree is estimated to exceed ``max_rows`` rows. This only affects partitioning.

    Paths are sampled in proportion to their length below a node, with one random draw per path, so the parent of a
    heavy node is always heavy too.
    """
    rows_per_sample = max_rows / 32
    suffix_length = "(reach - depth + 1)"
    sample = paths.filter(
        f"{uniform(0, 'conv_id')} * {rows_per_sample}D < {suffix_length}"
    ).groupBy("node")
    return checkpoint(
        sample.agg(
            expr(
                f"sum(greatest({suffix_length}, {rows_per_sample}D)) > {max_rows} AS crowded"
            )
        ).filter("crowded")
    )


def _aggregate_subtrees(paths: DataFrame, groups: Groups) -> DataFrame:
    """Aggregate path suffixes into trie nodes. Each subtree root has a null ``parent_conv_id`` until it is linked."""
    with_root = groups.with_totals(
        paths.select(*_PATH, "reach", *TOTALS),
        top="min(depth)",
        tree="min_by(node, depth)",
    )
    added_fields = ", ".join(f"{name} long" for name in ("parent_conv_id", *TOTALS))
    output = OutputSchema(
        with_root,
        ["node", "parent", "turn_key", "conv_id", "depth", "top"],
        added_fields,
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for subtrees, _ in whole_groups(batches, ["tree"]):
            node_rows, *aggregates = _aggregate_subtree_batch(subtrees)
            yield from output.table(
                subtrees.take(node_rows), [tuple(aggregates)]
            ).to_batches()

    nodes = (
        partition_by_group(with_root, ["tree"])
        .sortWithinPartitions("tree", "conv_id", "depth")
        .mapInArrow(aggregate_partition, output.schema)
    )
    return store(
        nodes.withColumn(
            "parent_conv_id", expr("IF(depth > top, parent_conv_id, NULL)")
        ).drop("top")
    )


def _aggregate_subtree_batch(paths: pa.Table) -> tuple[np.ndarray, ...]:
    """Aggregate complete subtrees bottom-up. Return each node's row index, ``parent_conv_id`` and totals.

    A node is represented by its row on the path of its minimum ``conv_id``, so its parent is the previous row.
    """
    node = paths["node"].combine_chunks().dictionary_encode().indices.to_numpy()
    conv_id, depth, size, end_depth, root_depth = to_numpy(
        paths, ["conv_id", "depth", "size", "reach", "top"]
    )
    totals = np.column_stack(to_numpy(paths, TOTALS))
    end_rows = np.flatnonzero(depth == end_depth)
    end_rows = end_rows[np.argsort(depth[end_rows])]
    end_rows_by_depth = np.split(
        end_rows, np.searchsorted(depth[end_rows], np.unique(depth)[1:])
    )

    min_conv_id = np.zeros_like(conv_id)
    node_rows_by_level = []
    parent_rows = end_rows[:0]
    for level_end_rows in reversed(end_rows_by_depth):
        rows = np.append(parent_rows, level_end_rows)
        rows = rows[np.lexsort((conv_id[rows], node[rows]))]
        is_group_start = np.append(True, node[rows[1:]] != node[rows[:-1]])
        node_rows = rows[is_group_start]
        node_totals = np.add.reduceat(totals[rows], np.flatnonzero(is_group_start))
        node_totals[:, _LEAVES] += node_totals[:, _CHILDREN] == 0
        node_totals[:, _SAVED] += (node_totals[:, _CONVS] - 1) * size[node_rows]
        totals[node_rows], min_conv_id[rows] = (
            node_totals,
            conv_id[node_rows][np.cumsum(is_group_start) - 1],
        )
        node_rows_by_level.append(node_rows)

        has_parent = depth[node_rows] > root_depth[node_rows]
        node_totals[:, _ENDS], node_totals[:, _CHILDREN] = 0, 1
        parent_rows = node_rows[has_parent] - 1
        totals[parent_rows] = node_totals[has_parent]
    rows = np.concatenate(node_rows_by_level)
    return rows, min_conv_id[rows - 1], *totals[rows].T


def _regroup_by_heavy_node(
    heavy_paths: DataFrame, subtree_nodes: DataFrame
) -> DataFrame:
    """Return one path for each heavy node that ends a conversation or is the parent of a root in ``subtree_nodes``."""
    subtree_roots = subtree_nodes.filter("parent_conv_id IS NULL").withColumns(
        {"n_ends": lit(0), "n_children": lit(1)}
    )
    path_ends = heavy_paths.filter("depth = reach")
    partial_totals = path_ends.select("node", "conv_id", "depth", *TOTALS)
    partial_totals = partial_totals.union(
        subtree_roots.selectExpr("parent", "conv_id", "depth - 1", *TOTALS)
    )
    sums = (F.sum(name).alias(name) for name in TOTALS)
    node_totals = partial_totals.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("reach"), *sums
    )
    return store(
        heavy_paths.select(*_PATH).join(
            broadcast_if_small(node_totals.drop("node")), "conv_id"
        )
    )


def _link_subtree_roots(nodes_by_round: list[DataFrame]) -> DataFrame:
    """Union the nodes of all rounds, filling in each subtree root's ``parent_conv_id`` from a later round."""
    nodes = reduce(DataFrame.union, nodes_by_round)
    if len(nodes_by_round) == 1:
        return nodes
    parents = reduce(DataFrame.union, nodes_by_round[1:]).selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    is_unlinked = expr("parent_conv_id IS NULL AND depth > 0")
    return nodes.filter(~is_unlinked).unionByName(
        join_group_summary(
            nodes.filter(is_unlinked).drop("parent_conv_id"), parents, ["parent"]
        )
    )
