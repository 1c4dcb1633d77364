"""Chat formatting: deduplicate the snapshots in a log into maximal conversations and render them.

A service that logs the full history with every request stores each conversation many times, a turn or two
longer each time. A rolling hash over the turns identifies every conversation prefix, and an anti-join keeps
the conversations that are not a prefix of another. Only hashes are shuffled until the texts are rendered.

A log has the columns ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with a null
``conv_id`` are dropped. A null text is treated as empty, a null role as ``unknown``, and duplicate rows count
once. Turns are ordered by turn number (nulls last), then by role, then by the MD5 of the text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    md5,
    when,
    xxhash64,
    zeroifnull,
)

from strandfront.llm.columns import text_or_empty
from strandfront.plans.groups import Groups, join_group_summary
from strandfront.plans.lineage import store
from strandfront.plans.ordering import (
    numbered,
    with_window_columns,
    sum_before,
    xor_before,
)

_TURN_ORDER_COLUMNS = ["unnumbered", "turn", "role", "digest"]
# A prefix is identified by two independent 64-bit hashes.
_HASH_COLUMNS = ["first_hash", "second_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between role and text, and after the text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def maximal_conversations(log_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Conversations are compared by the roles and texts of their turns, in order. Among duplicates the smallest id
    is kept, and ``n_copies`` is the size of the duplicate group. An empty log returns no rows.
    """
    turns_df = _normalize_turns(log_df)
    return _filter_maximal_conversations(
        _compute_prefix_hashes(turns_df, Groups.of(turns_df, ["conv_id"]))
    )


def format_chats(
    log_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the ``maximal_conversations`` as one row per turn, so a conversation never has to fit in one row.

    ``position`` is the zero-based turn index. Concatenating the rendered ``text`` in that order gives the full
    conversation, in which each turn spans code points ``start`` to ``end`` (exclusive). For turns of the trained role,
    the loss should apply from ``trained_start`` onward; for other turns it is null. Texts are never truncated.
    """
    turns_df = _normalize_turns(log_df)
    groups = Groups.of(turns_df, ["conv_id"])
    prefixes_df = _compute_prefix_hashes(turns_df, groups)
    turn_header = concat(lit(template.before_role), "role", lit(template.after_role))
    maximal_df = join_group_summary(
        prefixes_df, _filter_maximal_conversations(prefixes_df), groups
    ).withColumn("opening", turn_header)
    length_expr = f"length(opening) + n_chars + {len(template.after_text)}L"
    offsets_df = with_window_columns(
        maximal_df, groups, ["position"], start=sum_before(length_expr)
    )
    join_keys = ["conv_id", *_TURN_ORDER_COLUMNS]
    # collect_set deduplicates rows both before and after the shuffle, and the join reuses that shuffle.
    texts_df = turns_df.groupBy(*join_keys).agg(collect_set("text")[0].alias("text"))
    return texts_df.join(offsets_df.hint("shuffle_hash"), join_keys).select(
        "conv_id",
        "position",
        "n_turns",
        "n_copies",
        "role",
        concat("opening", "text", lit(template.after_text)).alias("text"),
        "start",
        expr(f"start + {length_expr} AS end"),
        when(
            col("role") == template.trained_role, col("start") + length("opening")
        ).alias("trained_start"),
    )


def _normalize_turns(log_df: DataFrame) -> DataFrame:
    return log_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        md5(text_or_empty("text")).alias("digest"),
        length(text_or_empty("text")).alias("n_chars"),
        text_or_empty("text").alias("text"),
    )


def _compute_prefix_hashes(turns_df: DataFrame, groups: Groups) -> DataFrame:
    """Return each distinct turn with its ``position``, its own hashes, and the XOR of all preceding turns' hashes.

    A turn's hash includes its position, so the XOR is order-sensitive. Unlike a chained hash, it can be
    combined from per-block results, which lets a very long conversation be split across tasks.
    """
    groups = Groups.of(turns_df, groups)
    numbered_df = numbered(
        turns_df.drop("text").distinct(), groups, _TURN_ORDER_COLUMNS, "position"
    )
    input_cols = "position", "role", "digest"
    hashed_df = numbered_df.withColumns(
        {
            f"own_{hash_col}": xxhash64(lit(hash_col), *input_cols)
            for hash_col in _HASH_COLUMNS
        }
    )
    return store(
        with_window_columns(
            hashed_df,
            groups,
            _TURN_ORDER_COLUMNS,
            **{hash_col: xor_before(f"own_{hash_col}") for hash_col in _HASH_COLUMNS},
        )
    )


def _filter_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    hash_aggs = (
        bit_xor(f"own_{hash_col}").alias(hash_col) for hash_col in _HASH_COLUMNS
    )
    conversations_df = prefixes_df.groupBy("conv_id").agg(
        count("*").alias("n_turns"), *hash_aggs
    )
    # Deduplicate both sides by hash so that a very common prefix or conversation does not skew the join.
    deduplicated_df = conversations_df.groupBy("n_turns", *_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = (
        prefixes_df.filter("position > 0")
        .select(col("position").alias("n_turns"), *_HASH_COLUMNS)
        .distinct()
    )
    return deduplicated_df.join(
        proper_prefixes_df, ["n_turns", *_HASH_COLUMNS], "left_anti"
    ).select("conv_id", "n_turns", "n_copies")
