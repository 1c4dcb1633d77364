import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import size, split

from strandfront.llm import prefix_trie as peeling
from strandfront.llm.prefix_trie import build_prefix_trie
from strandfront.llm.queries import trie_report
from strandfront.plans.limits import TASK_ROWS, settings
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_partition_invariant

# All chat turns in this file are synthetic test data.
CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_report(conversations):
    """Return the expected sorted report for a mapping of conversation ID to (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children[node[:-1]].append(node)

    def build_report_row(node):
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids_by_node[node]
            if conversations[conv_id] == node
        )
        return (
            conv_ids_by_node[node][0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids_by_node[node]),
            len(children[node]),
            sum(not children[other] for other in subtree),
            sum(
                (len(conv_ids_by_node[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(build_report_row, conv_ids_by_node))


def make_chat_log_df(spark, conversations):
    rows = [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), CHAT_LOG_SCHEMA
    )


def test_trie_report_matches_brute_force_regardless_of_partitioning(spark):
    rng = random.Random(1)

    def generate_turns(length):
        return tuple(
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "né😀", ""]))
            for _ in range(length)
        )

    long_chat = generate_turns(100)
    shared_prefix = generate_turns(3)
    chats = (
        [generate_turns(rng.randint(1, 5)) for _ in range(120)]
        + [shared_prefix] * 70
        + [long_chat, long_chat[:99], long_chat[:40] + generate_turns(2)]
    )
    chats += [(*shared_prefix, ("user", str(i))) for i in range(80)]
    conversations = dict(zip(rng.sample(range(-200_000, 200_000), len(chats)), chats))
    log_df = make_chat_log_df(spark, conversations)
    assert sorted(
        collect_partition_invariant(spark, lambda: trie_report(log_df))
    ) == brute_force_report(conversations)


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, 0, "b", "x"),
        (1, None, None, None),
        (1, 0, "a", "z"),
        (1, 0, "a", "y"),
        (None, 0, "a", "lost"),
    ]
    rows += [
        (2, 1, "", ""),
        (2, 2, "a", "y"),
        (2, 2, "a", "y"),
        (3, 0, "ay", ""),
        (4, 0, "a", "y" * 500_000),
    ]
    log_df = with_conflicting_columns(
        spark.createDataFrame(rows, CHAT_LOG_SCHEMA),
        "depth",
        "node",
        "count",
        "size",
        "copy",
    )
    conv_ids_df = spark.createDataFrame([(9,), (9,), (1,), (None,)], "conv_id long")
    assert sorted(trie_report(log_df, conv_ids_df).collect()) == brute_force_report(
        {
            1: (("", ""), ("a", "y"), ("a", "z"), ("b", "x")),
            2: (("", ""), ("a", "y"), ("a", "y")),
            3: (("ay", ""),),
            4: (("a", "y" * 500_000),),
            9: (),
        }
    )


def test_empty_log_has_no_nodes(spark):
    assert trie_report(spark.createDataFrame([], CHAT_LOG_SCHEMA)).count() == 0


def test_conversations_can_be_reconstructed_from_nodes(spark):
    hello = ("user", "Hello there")
    conversations = {
        1: (hello,),
        2: (hello, ("assistant", "Hi")),
        3: (hello, hello),
        4: (("assistant", "Hi"),),
    }
    log_df = make_chat_log_df(spark, conversations)
    trie = build_prefix_trie(log_df, size=size(split("text", " ")))
    nodes = {row.node: row for row in trie.with_turns(log_df).collect()}

    def reconstruct_turns(node):
        return (
            (*reconstruct_turns(nodes[node.parent]), (node.role, node.text))
            if node.depth
            else ()
        )

    assert {
        row.conv_id: reconstruct_turns(nodes[row.node])
        for row in trie.endings.collect()
    } == conversations
    assert [
        (row.n_convs, row.saved_tokens) for row in nodes.values() if row.depth == 0
    ] == [(4, 4)]


@pytest.mark.parametrize(
    "text",
    ["string(turn)", "IF(turn < 2, 'same', string(id))"],
    ids=["copies", "opening"],
)
def test_skewed_subtree_is_not_sent_to_a_single_task(spark, monkeypatch, text):
    original_whole_groups = peeling.whole_groups

    def size_checked_whole_groups(batches, keys):
        for table, bounds in original_whole_groups(batches, keys):
            if np.diff(bounds).max() > 1500:
                raise MemoryError("a hot subtree reached one task")
            yield table, bounds

    monkeypatch.setattr(peeling, "whole_groups", size_checked_whole_groups)
    log_df = spark.range(15_000).selectExpr(
        "id div 3 AS conv_id", "id % 3 AS turn", "'user' AS role", f"{text} AS text"
    )
    with settings(spark, {TASK_ROWS.key: 500}):
        assert (
            build_prefix_trie(log_df).nodes.filter("depth = 2").first().n_convs == 5000
        )


def test_handles_conversations_with_thousands_of_turns(spark):
    log_df = spark.range(20_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'ab' AS text"
    )
    nodes_df = build_prefix_trie(log_df).nodes
    assert nodes_df.selectExpr(
        "count(*)", "max(saved_tokens)", "max(n_leaves)"
    ).first() == (10_001, 20_000, 1)
