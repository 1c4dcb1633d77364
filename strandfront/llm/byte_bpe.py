"""Byte-level BPE with a ``.tiktoken`` rank file, implemented as a tree reduction.

A piece of text is encoded by merging the encodings of its two halves (see ``seams``) and decoded by concatenating
their bytes. A task deduplicates the words in each batch of texts before encoding them. No shuffle is required.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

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
from strandfront.llm.seams import EMPTY_SLOT, MergeTable

# Splits a text into pieces that are encoded independently.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16. The tiktoken library does not classify them as letters or numbers.
_RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_UNICODE_PATTERN = regex.compile(
    "[%s]"
    % regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_UNICODE_RANGES
    )
)
# Matches the UTF-8 bytes of a word of Latin-1 letters with an optional leading space, which is always a single piece.
_PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

# Limits on the text bytes or tokens that a task processes per batch.
_RUN_BYTES, _RUN_TOKENS = 1 << 21, 1 << 19


@dataclass(frozen=True)
class RankFile:
    """A tiktoken vocabulary. ``ranks`` maps each token's bytes to its rank, which is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        if (
            len(set(self.ranks.values())) < len(self.ranks)
            or min(self.ranks.values()) < 0
        ):
            raise ValueError("ranks must be distinct and not negative")

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> "RankFile":
        """Load a file with one Base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        fields = (
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
            .read_bytes()
            .split()
        )
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            )
        )

    def spellings(self) -> pa.Array:
        """Return token bytes indexed by id, with empty entries for unused ids and one trailing sentinel."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )


def encode(
    documents: DataFrame,
    tokenizer: RankFile,
    text: str = "text",
    ids: str = "token_ids",
) -> DataFrame:
    """Tokenize each text into the column ``ids``, replacing any existing column of that name.

    The ids match the tiktoken library without special tokens. Null or empty texts produce an empty list, and texts
    and words are never truncated. Invalid UTF-8 is encoded as raw bytes. Rows are encoded independently, so
    duplicates are preserved and empty input produces empty output.
    """
    merges = MergeTable(tokenizer.ranks)
    token_bytes = tokenizer.spellings()

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(pc.binary_length(texts), _RUN_BYTES):
                yield encode_texts(texts[batch_slice], merges, token_bytes)

    return documents.withColumn(ids, encode_udf(text_or_empty(text).cast("binary")))


def decode(
    df: DataFrame, tokenizer: RankFile, ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """Decode the token ``ids`` into the binary column ``decoded``, replacing any existing column of that name.

    Null lists, null ids and unknown ids decode to empty bytes.
    """
    token_bytes = tokenizer.spellings()
    unknown_id = len(token_bytes) - 1

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0)
        decoded_batches = [pa.array([], pa.large_binary())]
        for batch_slice in slice_by_size(lengths, _RUN_TOKENS):
            tokens = id_lists[batch_slice].flatten().fill_null(unknown_id).to_numpy()
            leaves = token_bytes.take(
                np.where((tokens >= 0) & (tokens < unknown_id), tokens, unknown_id)
            )
            decoded_batches.append(
                _merge_leaves_pairwise(leaves, lengths[batch_slice].to_numpy())
            )
        return pa.concat_arrays(decoded_batches).cast(pa.binary())

    return df.withColumn(decoded, decode_udf(named(ids)))


def pack_token_ids(ids: str = "token_ids") -> Column:
    """Pack a list of ids as little-endian 32-bit integers, the format that trainers memory-map. Nulls are dropped."""

    @arrow_udf("binary")
    def pack_udf(id_lists: pa.Array) -> pa.Array:
        tokens = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return binary_array_from_offsets(
            tokens.to_numpy().astype("<u4"), 4 * offsets
        ).cast(pa.binary())

    return pack_udf(named(ids))


def encode_texts(
    texts: pa.Array, merges: MergeTable, token_bytes: pa.Array
) -> pa.ListArray:
    """Return the token ids of each text."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = _find_safe_split_points(data)
    is_split_point[text_offsets] = True
    split_points = np.flatnonzero(is_split_point)
    words = binary_array_from_offsets(data, split_points).dictionary_encode()

    is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    plain_pieces = list_array_from_offsets(
        words.dictionary.filter(is_plain), np.arange(is_plain.sum() + 1)
    )
    other_words = words.dictionary.filter(~is_plain).to_pylist()
    word_pieces = pa.concat_arrays(
        [plain_pieces, pa.array(map(_pieces, other_words), plain_pieces.type)]
    )
    word_tokens = concat_list_groups(
        _encode_pieces(word_pieces.flatten(), merges, token_bytes),
        word_pieces.offsets.to_numpy(),
    )
    word_positions = (
        np.where(
            is_plain, np.cumsum(is_plain), len(plain_pieces) + np.cumsum(~is_plain)
        )
        - 1
    )
    return concat_list_groups(
        word_tokens.take(word_positions[words.indices]),
        np.searchsorted(split_points, text_offsets),
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed piece boundaries: a letter followed by non-letter ASCII, or a visible character by a space."""
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    ends_visible_char = (data > ord(" ")) & (data < 0x80)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | ends_visible_char[
        :-1
    ] & (data[1:] == ord(" "))


def _pieces(data: bytes) -> list[bytes]:
    word = data.decode(errors="surrogateescape")
    matches = _PRETOKENIZE_PATTERN.finditer(
        word
        if word.isascii()
        else _RECENT_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", word)
    )
    return [
        word[match.start() : match.end()].encode(errors="surrogateescape")
        for match in matches
    ]


def _encode_pieces(
    pieces: pa.Array, merges: MergeTable, token_bytes: pa.Array
) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(pieces)
    tokens = merges.reduce(data, offsets)
    # A piece that exactly matches a vocabulary entry is encoded as that token, even if no merge sequence produces it.
    exact_ids = pc.index_in(pieces, token_bytes).fill_null(EMPTY_SLOT).to_numpy()
    tokens[np.repeat(exact_ids != EMPTY_SLOT, np.diff(offsets))] = EMPTY_SLOT
    tokens[offsets[:-1][exact_ids != EMPTY_SLOT]] = exact_ids[exact_ids != EMPTY_SLOT]
    return list_array_from_offsets(
        tokens[tokens != EMPTY_SLOT], lengths_to_offsets(tokens != EMPTY_SLOT)[offsets]
    )


def _merge_leaves_pairwise(leaves: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate adjacent leaves pairwise, level by level, until each group is reduced to a single value.

    Adjacent leaves are contiguous in memory, so concatenating two only drops the offset between them.
    """
    data, offsets = get_bytes_and_offsets(leaves)
    while group_sizes.max(initial=0) > 1:
        _, positions = expand_ranges(np.zeros_like(group_sizes), group_sizes)
        offsets = offsets[np.append(positions & 1 == 0, True)]
        group_sizes = (group_sizes + 1) // 2
    return binary_array_from_offsets(data, offsets[lengths_to_offsets(group_sizes)])
