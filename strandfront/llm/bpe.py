"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each pre-tokenized piece has a segment tree over the ranks of its adjacent pairs, whose root holds the leftmost
lowest-rank merge. A merge updates three leaves and their ancestors, so a piece of n bytes takes O(n log n) steps.
A task deduplicates the pieces in each batch of texts and vectorizes the updates across their trees.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from strandfront.llm.batches import (
    lengths_to_offsets,
    concat_list_groups,
    expand_ranges,
    get_bytes_and_offsets,
    list_array_from_offsets,
    binary_array_from_offsets,
    slice_by_size,
)
from strandfront.llm.columns import named, text_or_empty
from strandfront.llm.minimum_trees import MinSegmentTrees
from strandfront.llm.vocabulary import NO_TOKEN, Vocabulary

# Limits on the text bytes or tokens that a task processes per batch.
_MAX_BATCH_BYTES = 1 << 20
_MAX_BATCH_TOKENS = 1 << 20
# With fewer pieces than this (e.g. a single very long one), a scalar loop is faster than vectorized merging.
_MIN_VECTORIZED_BATCH_SIZE = 12


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    ids: str = "token_ids",
) -> DataFrame:
    """Tokenize each full text into the column ``ids``, replacing any existing column of that name.

    The ids match the tokenizers library without added special tokens, truncation or padding. A special token
    that appears literally in a text is encoded as that token. Null or empty texts produce an empty list. Rows are
    encoded independently, so duplicates are preserved and empty input produces empty output.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(pc.binary_length(texts), _MAX_BATCH_BYTES):
                yield encode_texts(texts[batch_slice], vocabulary)
        # The Python worker is reused across tasks and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    return documents.withColumn(ids, encode_udf(text_or_empty(text)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded"
) -> DataFrame:
    """Decode the token ``ids`` into the column ``text``, replacing any existing column of that name.

    Special tokens are included. Null and unknown ids are skipped, a null list decodes to an empty string, and
    invalid UTF-8 is replaced with U+FFFD. If the tokenizer file has no decoder, tokens are joined with spaces.
    """
    token_bytes = vocabulary.spellings
    separator = vocabulary.separator

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_token = np.append(token_bytes.is_valid(), False)
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0)
            for batch_slice in slice_by_size(lengths, _MAX_BATCH_TOKENS):
                tokens = (
                    id_lists[batch_slice]
                    .flatten()
                    .fill_null(NO_TOKEN)
                    .to_numpy()
                    .clip(NO_TOKEN, len(token_bytes))
                )
                is_known = is_token[tokens]
                offsets = lengths_to_offsets(is_known)[
                    lengths_to_offsets(lengths[batch_slice])
                ]
                yield pc.binary_join(
                    list_array_from_offsets(
                        token_bytes.take(tokens[is_known]), offsets
                    ),
                    separator,
                )

    return df.withColumn(text, make_valid_utf8(decode_udf(named(ids)).cast("string")))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text."""
    data, text_offsets = get_bytes_and_offsets(texts)
    # It is safe to split where a space or newline follows a visible one- or two-byte character: a piece always
    # ends there, and normalization does not look past it.
    ends_visible_char = (data > ord(" ")) & (data < 128)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    ) & ends_visible_char[:-1]
    is_split_point[text_offsets] = True
    split_points = np.flatnonzero(is_split_point)
    chunks = binary_array_from_offsets(data, split_points).dictionary_encode()

    chunk_pieces = vocabulary.pieces(chunks.dictionary)
    pieces = chunk_pieces.flatten().dictionary_encode()
    piece_tokens = _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    chunk_tokens = concat_list_groups(piece_tokens, chunk_pieces.offsets.to_numpy())
    return concat_list_groups(
        chunk_tokens.take(chunks.indices), np.searchsorted(split_points, text_offsets)
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(pieces)
    starts = offsets[:-1]
    last_positions = offsets[1:] - 1
    tokens = vocabulary.byte_ids[data]
    tokens[last_positions] = vocabulary.last_byte_ids[data[last_positions]]
    for special_token, token_id in vocabulary.special_ids.items():
        if (piece_idx := pc.index(pieces, special_token).as_py()) >= 0:
            (
                tokens[starts[piece_idx] : last_positions[piece_idx]],
                tokens[last_positions[piece_idx]],
            ) = (NO_TOKEN, token_id)

    depths = np.frexp(np.diff(offsets))[1]
    for depth in np.unique(depths):
        piece_indices = np.flatnonzero(depths == depth)
        rows, positions = expand_ranges(
            offsets[piece_indices], offsets[piece_indices + 1]
        )
        columns = positions - offsets[piece_indices][rows]
        padded = np.full((len(piece_indices), 1 << depth), NO_TOKEN, np.int32)
        padded[rows, columns] = tokens[positions]
        _merge_rows(padded, vocabulary)
        tokens[positions] = padded[rows, columns]
    is_token = tokens != NO_TOKEN
    return list_array_from_offsets(
        tokens[is_token], lengths_to_offsets(is_token)[offsets]
    )


def _merge_rows(padded: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply BPE merges in place, leaving ``NO_TOKEN`` in freed slots. Rows must end in ``NO_TOKEN`` and have power-of-two width."""
    tokens = padded.ravel()
    flat_indices = np.arange(padded.size).reshape(padded.shape)
    next_idx = np.roll(flat_indices, -1, axis=1).ravel()
    prev_idx = np.roll(flat_indices, 1, axis=1).ravel()
    trees = MinSegmentTrees(
        vocabulary.ranks(tokens, tokens[next_idx]).reshape(padded.shape)
    )

    def merge(rank, left, get_rank: Callable, update: Callable) -> None:
        before, right = prev_idx[left], next_idx[left]
        after = next_idx[right]
        tokens[left], tokens[right] = vocabulary.merged_ids[rank], NO_TOKEN
        next_idx[left], prev_idx[after] = after, left
        update(right, vocabulary.no_rank)
        update(before, get_rank(tokens[before], tokens[left]))
        update(left, get_rank(tokens[left], tokens[after]))

    active_rows = np.arange(len(padded))
    while len(active_rows) >= _MIN_VECTORIZED_BATCH_SIZE:
        rank, left = trees.minimum(active_rows)
        mergeable = rank != vocabulary.no_rank
        merge(rank[mergeable], left[mergeable], vocabulary.ranks, trees.update)
        active_rows = active_rows[mergeable]
    for row in active_rows:
        while (best_merge := trees.minimum(row))[0] != vocabulary.no_rank:
            merge(*best_merge, vocabulary.rank, trees.update_one)
