import random

from strandfront.llm import queries
from strandfront.llm.chat import ChatTemplate, format_chats, maximal_conversations
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import group_rows, collect_partition_invariant

# All chat turns in this file are synthetic test data.
CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def find_maximal_conversations(conversations):
    """Return (first id, turn count, copy count) for each distinct conversation that is not a prefix of a longer one."""
    prefixes = {
        turns[:length] for turns in conversations for length in range(len(turns))
    }
    return sorted(
        (conversations.index(turns), len(turns), conversations.count(turns))
        for turns in set(conversations) - prefixes
    )


def format_chat_ml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prefix_deduplication_matches_brute_force_regardless_of_partitioning(spark):
    rng = random.Random(0)

    def make_conversation(n_turns):
        return tuple(
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "né😀"]))
            for _ in range(n_turns)
        )

    long_conv = make_conversation(200)
    conversations = [
        *(make_conversation(rng.randint(1, 4)) for _ in range(150)),
        long_conv[:130],
        long_conv,
        long_conv[:199],
        long_conv[::-1],
    ]
    rows = [
        (conv_id, 3 * i + conv_id, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    log_df = spark.createDataFrame(rng.sample(rows * 2, 2 * len(rows)), CHAT_LOG_SCHEMA)
    assert sorted(
        maximal_conversations(log_df).collect()
    ) == find_maximal_conversations(conversations)

    rendered = group_rows(
        sorted(collect_partition_invariant(spark, lambda: format_chats(log_df))),
        "conv_id",
    )
    assert [
        (*key, turn_rows[0].n_turns, turn_rows[0].n_copies)
        for key, turn_rows in rendered.items()
    ] == find_maximal_conversations(conversations)
    for (conv_id,), turn_rows in rendered.items():
        expected_text = format_chat_ml(conversations[conv_id])
        assert "".join(turn.text for turn in turn_rows) == expected_text
        assert all(
            expected_text[turn.start : turn.end] == turn.text for turn in turn_rows
        )
        trained_spans = [
            expected_text[turn.trained_start : turn.end]
            for turn in turn_rows
            if turn.trained_start is not None
        ]
        assert trained_spans == [
            f"{text}<|im_end|>\n"
            for role, text in conversations[conv_id]
            if role == "assistant"
        ]


def test_short_and_very_long_conversations_yield_one_row_per_turn(spark):
    log_df = spark.range(10_010).selectExpr(
        "int(id < 10) AS conv_id", "id AS turn", "'user' AS role", "hex(id) AS text"
    )
    totals_df = (
        format_chats(log_df).groupBy("n_turns").agg({"*": "count", "position": "max"})
    )
    assert sorted(map(sorted, totals_df.collect())) == [
        [9, 10, 10],
        [9999, 10_000, 10_000],
    ]


def test_handles_nulls_ties_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "tied"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 5, "unknown", "tied"),
        (2, 6, "user", ""),
        (3, 0, "user", "x" * 500_000),
    ]
    log_df = with_conflicting_columns(
        spark.createDataFrame(rows, CHAT_LOG_SCHEMA), "part", "position", "digest"
    )
    actual = sorted(format_chats(log_df, ChatTemplate("<", ">", ";", "user")).collect())
    assert actual == [
        (1, 0, 3, 1, "unknown", "<unknown>tied;", 0, 14, None),
        (1, 1, 3, 1, "user", "<user>;", 14, 21, 20),
        (1, 2, 3, 1, "user", "<user>last;", 21, 32, 27),
        (3, 0, 1, 1, "user", f"<user>{'x' * 500_000};", 0, 500_007, 6),
    ]
    assert format_chats(log_df.limit(0)).count() == 0


def test_formatted_chats_on_sample_conversations(spark, sample_tables):
    turns_by_conv = {}
    for row in sorted(
        tuple(row.values()) for row in read_sample_rows(sample_tables, "conversations")
    ):
        turns_by_conv[row[0]] = (*turns_by_conv.get(row[0], ()), row[2:])
    rendered = group_rows(
        sorted(queries.formatted_chats(spark, sample_tables).collect()), "conv_id"
    )
    actual = [
        (*key, "".join(turn.text for turn in turn_rows))
        for key, turn_rows in rendered.items()
    ]
    assert actual == [
        (conv_id, format_chat_ml(turns_by_conv[conv_id]))
        for conv_id, _, _ in find_maximal_conversations(list(turns_by_conv.values()))
    ]
