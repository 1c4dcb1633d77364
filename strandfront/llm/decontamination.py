"""Benchmark decontamination: find and remove the passages that documents share with benchmark items.

Each task splits its documents into shards and builds a word-level FM-index over one shard at a time. Benchmark
items are stored in blocks on shared storage. Each block's phrases are looked up by backward search, and the
matches are located and merged into spans. Documents are read once and never shuffled, and the result is exact
because words are compared directly rather than hashed.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only ASCII letters are case-folded.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    concat,
    exists,
    lit,
    struct,
    transform,
)

from strandfront.arguments import require_positive
from strandfront.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    get_bytes_and_offsets,
    list_array_from_offsets,
    binary_array_from_offsets,
    slice_by_size,
)
from strandfront.llm.columns import named, text_or_empty, total, with_struct_fields
from strandfront.llm.fm_index import FMIndex
from strandfront.llm.spans import replace_spans
from strandfront.plans.limits import ConfigLimit
from strandfront.plans.lineage import store
from strandfront.plans.sizes import TableSize
from strandfront.storage import get_task_filesystem

# Bytes of document text per index. Building the index takes about 20 times as much memory.
SHARD_BYTES = ConfigLimit("spark.strandfront.shardBytes", 1 << 22)
# Bytes of benchmark items a task loads at once. Multiple blocks are re-read for every shard, so use larger shards then.
ITEM_BLOCK_BYTES = ConfigLimit("spark.strandfront.itemBlockBytes", 1 << 25)

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Add these benchmark overlap columns, replacing existing columns with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a phrase match;
    - ``item_ids``: the ids of items with a matching phrase, as sorted distinct strings;
    - ``leaks``: the spans of matched words, as ``start`` and ``end`` in code points and ``first_word`` and
      ``end_word`` in words, with exclusive ends.

    ``benchmark_df`` has ``item_id`` and ``text``. An item's phrases are its n-grams of ``window`` words, or the whole
    item if it is shorter. Null texts have no words, and texts are never truncated. An item with a null id still
    matches but is omitted from ``item_ids``. Duplicate items count once and duplicate documents are kept. An empty
    benchmark matches nothing, and an empty ``documents_df`` returns no rows.
    """
    matches_df, match_col = _with_leak_matches(
        documents_df, benchmark_df, window, text_col
    )
    spans = col(match_col).spans
    n_hit = total(transform(spans, lambda span: span.end_word - span.first_word))
    item_ids = array_distinct(array_compact(col(match_col).item_ids))
    report = struct(col(match_col).n_words, n_hit, array_sort(item_ids), spans)
    return with_struct_fields(
        matches_df, report, ["n_words", "n_hit", "item_ids", "leaks"]
    ).drop(match_col)


def remove_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    text_col: str = "text",
    placeholder: str = "[…]",
) -> DataFrame:
    """Replace the ``leaks`` in each text with ``placeholder``, and drop documents that are entirely leaked.

    The placeholder counts as a word, so the text around a removed span cannot join into a new phrase. Texts
    without leaks, including null texts, and all other columns are unchanged.
    """
    matches_df, match_col = _with_leak_matches(
        documents_df, benchmark_df, window, text_col
    )
    spans = col(match_col).spans
    is_fully_leaked = exists(
        spans, lambda span: span.end_word - span.first_word == col(match_col).n_words
    )
    cleaned_text = replace_spans(named(text_col), spans, lambda span: lit(placeholder))
    return (
        matches_df.filter(~is_fully_leaked)
        .withColumn(text_col, cleaned_text)
        .drop(match_col)
    )


@dataclass(frozen=True)
class _Words:
    """The dictionary-encoded words of a batch of texts. ``bounds`` holds each text's offset into ``numbers``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        normalized, text_offsets, starts, ends = _word_positions(texts)
        words = binary_array_from_offsets(
            normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )


@dataclass(frozen=True)
class _Phrases:
    """A block of benchmark items, with each phrase's word range and its item's index into ``item_ids``."""

    words: _Words
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def read(cls, file: str, window: int) -> "_Phrases":
        filesystem, path = get_task_filesystem(unquote(file))
        items = pq.ParquetFile(path, filesystem=filesystem).read(use_threads=False)
        words = _Words.of(items["text"].combine_chunks())
        item_starts = words.bounds[:-1]
        item_ends = words.bounds[1:]
        item_rows, starts = expand_ranges(
            item_starts,
            np.minimum(np.maximum(item_ends - window, item_starts) + 1, item_ends),
        )
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        ends = np.minimum(starts + window, item_ends[item_rows]).astype(np.int32)
        return cls(
            words,
            starts.astype(np.int32),
            ends,
            encoded_ids.indices.to_numpy()[item_rows],
            encoded_ids.dictionary,
        )


def _with_leak_matches(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int, text_col: str
) -> tuple[DataFrame, str]:
    """Add a struct column of ``n_words``, ``item_ids`` and ``spans``, and return the DataFrame and the column name."""
    require_positive(window=window)
    shard_bytes = SHARD_BYTES(documents_df.sparkSession)
    block_files = _write_benchmark_blocks(benchmark_df)
    match_col = f"found_{uuid.uuid4().hex}"

    @arrow_udf(f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_block = lru_cache(1)(partial(_Phrases.read, window=window))
        for texts in batches:
            for shard in slice_by_size(pc.binary_length(texts), shard_bytes):
                yield _search_shard(texts[shard], map(read_block, block_files))

    return (
        with_struct_fields(
            documents_df,
            struct(search(_with_trailing_space(text_or_empty(text_col)))),
            [match_col],
        ),
        match_col,
    )


def _write_benchmark_blocks(benchmark_df: DataFrame) -> list[str]:
    """Write the deduplicated items to shared storage and return the file paths, one per block."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"),
        _with_trailing_space(text_or_empty("text")).alias("text"),
    )
    num_blocks = (
        TableSize.of(items_df).bytes // ITEM_BLOCK_BYTES(benchmark_df.sparkSession) + 1
    )
    return store(
        items_df.distinct().repartition(num_blocks, "item_id", "text")
    ).inputFiles()


def _with_trailing_space(text: Column) -> Column:
    """Append a space so that a word cannot span two adjacent texts in a batch."""
    return concat(text, lit(" "))


def _search_shard(texts: pa.Array, blocks: Iterable[_Phrases]) -> pa.StructArray:
    """Index a shard once, then search it for the phrases of each block in turn."""
    words = _Words.of(texts)
    index = FMIndex(np.insert(words.numbers + 1, words.bounds[1:], 0))
    # For each word position, the end of the longest match that starts there.
    max_match_ends = np.zeros(len(words.numbers), np.int64)
    doc_index_chunks = [np.empty(0, np.int64)]
    item_id_chunks = [pa.array([], pa.string())]
    for phrases in blocks:
        starts, ends, doc_indices, item_indices = _find_phrase_occurrences(
            words, index, phrases
        )
        np.maximum.at(max_match_ends, starts, ends)
        doc_index_chunks.append(doc_indices)
        item_id_chunks.append(phrases.item_ids.take(item_indices))

    doc_indices = np.concatenate(doc_index_chunks)
    item_ids_by_doc = pa.concat_arrays(item_id_chunks).take(np.argsort(doc_indices))
    item_id_lists = list_array_from_offsets(
        item_ids_by_doc,
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
    )
    spans = _merge_spans(
        texts,
        words.bounds,
        np.flatnonzero(max_match_ends),
        max_match_ends[max_match_ends > 0],
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), item_id_lists, spans], ["n_words", "item_ids", "spans"]
    )


def _find_phrase_occurrences(
    words: _Words, index: FMIndex, phrases: _Phrases
) -> tuple[np.ndarray, ...]:
    """Return the word ranges of all phrase matches and the distinct (document, item) pairs, sorted by document."""
    vocab_mapping = (
        pc.index_in(phrases.words.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = vocab_mapping[phrases.words.numbers] + 1
    oov_prefix_counts = lengths_to_offsets(symbols == 0)
    candidates = np.flatnonzero(
        oov_prefix_counts[phrases.starts] == oov_prefix_counts[phrases.ends]
    )
    low, high = index.search(
        symbols, phrases.starts[candidates], phrases.ends[candidates]
    )
    matches = np.stack([low, high, (phrases.ends - phrases.starts)[candidates]])[
        :, low < high
    ]
    item_indices = phrases.items[candidates][low < high]

    # Deduplicate so that a phrase repeated within or across items is located only once.
    (low, high, lengths), phrase_ids = np.unique(matches, axis=1, return_inverse=True)
    occurrence_phrase_ids, rows = expand_ranges(low, high)
    positions = index.locate(rows)
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - doc_indices

    phrase_ids, item_indices = _distinct_pairs(phrase_ids.ravel(), item_indices)
    hit_docs, hit_phrases = _distinct_pairs(doc_indices, occurrence_phrase_ids)
    hit_rows, item_rows = expand_ranges(
        *np.searchsorted(phrase_ids, [hit_phrases, hit_phrases + 1])
    )
    return (
        starts,
        starts + lengths[occurrence_phrase_ids],
        *_distinct_pairs(hit_docs[hit_rows], item_indices[item_rows]),
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)


def _merge_spans(
    texts: pa.Array, word_bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text, and add their code point offsets."""
    order = np.argsort(starts)
    starts, running_max_ends = starts[order], np.maximum.accumulate(ends[order])
    doc_indices = np.searchsorted(word_bounds, starts, "right") - 1
    is_span_start = (starts > np.roll(running_max_ends, 1)) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    doc_indices = doc_indices[is_span_start]
    starts, ends = (
        starts[is_span_start] - word_bounds[doc_indices],
        running_max_ends[np.roll(is_span_start, -1)] - word_bounds[doc_indices],
    )

    matched_docs, text_indices = np.unique(doc_indices, return_inverse=True)
    normalized, text_offsets, word_starts, word_ends = _word_positions(
        texts.take(matched_docs)
    )
    word_offsets = np.searchsorted(word_starts, text_offsets)[text_indices]
    byte_offsets = np.stack(
        [
            text_offsets[text_indices],
            word_starts[word_offsets + starts],
            word_ends[word_offsets + ends - 1],
        ]
    )
    continuation_offsets = np.flatnonzero(
        np.frombuffer(normalized, np.uint8) >> 6 == 0b10
    )
    text_start, char_start, char_end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    fields = [
        field.astype(np.int32)
        for field in (char_start - text_start, char_end - text_start, starts, ends)
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "end_word"]
    )
    return list_array_from_offsets(
        spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    )


def _word_positions(
    texts: pa.Array,
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes with spaces between words, the text offsets, and the word start and end offsets."""
    data, text_offsets = get_bytes_and_offsets(texts)
    normalized = data.tobytes().translate(_NORMALIZATION_TABLE)
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    return normalized, text_offsets, word_boundaries[::2], word_boundaries[1::2]
