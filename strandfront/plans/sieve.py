"""Bloom filter joins between a very large table with few matching rows and a table too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from strandfront.plans.limits import BROADCAST_BYTES
from strandfront.plans.lineage import checkpoint
from strandfront.plans.sizes import TableSize

_WORDS_PER_BLOCK = 8
_KEYS_PER_WORD = 4
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 48


def bloom_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` with ``lookup_df`` on ``key``, which must be a 64-bit hash.

    If ``lookup_df`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, sized to fit
    the limit. The filter drops most unmatched rows before the shuffle and has no false negatives.
    """
    lookup_df = checkpoint(lookup_df)
    size = TableSize.of(lookup_df)
    if size.fits_broadcast(lookup_df.sparkSession):
        return df.join(broadcast(lookup_df), key)
    return _apply_bloom_filter(df, lookup_df, key, size.rows).join(
        lookup_df.hint("merge"), key
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key``, a 64-bit hash, appears in ``lookup_df``, without shuffling ``df``.

    The result may include a few false positives.
    """
    size = TableSize.of(lookup_df.select(key))
    if size.fits_broadcast(lookup_df.sparkSession):
        return df.join(broadcast(lookup_df.select(key)), key, "left_semi").select(
            *df.columns
        )
    return _apply_bloom_filter(df, lookup_df, key, size.rows)


def _apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    target_blocks = num_keys // (_KEYS_PER_WORD * _WORDS_PER_BLOCK)
    num_blocks = max(
        1, min(target_blocks, BROADCAST_BYTES(lookup_df.sparkSession) // _BLOCK_BYTES)
    )
    block_id = expr(f"pmod(shiftright({key}, 27), {num_blocks}) AS _block")
    word_index = f"int(shiftright({key}, 24) & {_WORDS_PER_BLOCK - 1})"
    mask = (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
        + ")"
    )
    word_aggs = ", ".join(
        f"bit_or(IF({word_index} = {i}, {mask}, 0))" for i in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = lookup_df.groupBy(block_id).agg(
        expr(f"array({word_aggs}) AS _words")
    )
    filtered_df = (
        df.select("*", block_id)
        .join(broadcast(bloom_filter), "_block")
        .filter(f"_words[{word_index}] & {mask} = {mask}")
    )
    return filtered_df.drop("_block", "_words")
