"""Detect periodic runs: consecutive repeats of a word sequence, as in degenerate language model output.

Words are split on ASCII whitespace and indexed from 0. A run is a sequence of words with a smallest ``period``
that cannot be extended in either direction. Runs of all periods are found exactly, in O(n log n) time for any
text of n words, using the string synchronising sets in ``synchronising``. Each task searches a batch of texts
at once, and no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, concat, lit, when

from strandfront.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_array_from_offsets,
    binary_array_from_offsets,
    slice_by_size,
)
from strandfront.llm.columns import text_or_empty, with_struct_fields
from strandfront.llm.synchronising import MIN_REPEATS, runs_in

_RUN_SCHEMA = "struct<start: long, length: long, period: long>"
_BATCH_BYTES = 1 << 18


def find_runs(
    documents: DataFrame,
    least_repeats: int = MIN_REPEATS,
    least_words: int = 6,
    text: str = "text",
) -> DataFrame:
    """Add the following columns, replacing any existing columns with the same names:

    - ``runs``: ``start``, ``length`` and ``period``, in words, of every run with at least ``least_words`` words
      and ``least_repeats`` periods, sorted by start and then by period. Runs may overlap or be nested.
    - ``collapsed``: the words joined by single spaces, keeping only the first period of each run.

    Null text is treated as empty and has no runs. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output.
    """
    if least_repeats < MIN_REPEATS:
        raise ValueError(f"least_repeats must be at least {MIN_REPEATS}")

    @arrow_udf(f"runs array<{_RUN_SCHEMA}>, collapsed binary")
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), _BATCH_BYTES):
                yield _find_runs_in_batch(texts[row_slice], least_repeats, least_words)

    # Append a space so that a text's last word does not merge with the next text in the batch.
    runs_df = with_struct_fields(
        documents,
        find_runs_udf(concat(text_or_empty(text), lit(" ")).cast("binary")),
        ["runs", "collapsed"],
    )
    return runs_df.withColumn("collapsed", col("collapsed").cast("string"))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats of its period (the first on ties), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            best.length * run.period >= run.length * best.period, best
        ).otherwise(run)

    return aggregate(runs, lit(None).cast(_RUN_SCHEMA), pick_more_repeated)


def _find_runs_in_batch(
    texts: pa.Array, least_repeats: int, least_words: int
) -> pa.StructArray:
    words, word_offsets = _words(texts)
    all_runs = runs_in(words.dictionary_encode().indices.to_numpy(), word_offsets)
    text_indices, starts, lengths, periods = all_runs[
        :, all_runs[2] >= np.maximum(least_words, least_repeats * all_runs[3])
    ]
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, word_offsets[text_indices] + starts + periods, 1)
    np.add.at(coverage_deltas, word_offsets[text_indices] + starts + lengths, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    separator = pa.scalar(b" ", pa.large_binary())
    collapsed = pc.binary_join(
        list_array_from_offsets(
            words.filter(keep_mask), lengths_to_offsets(keep_mask)[word_offsets]
        ),
        separator,
    ).cast(pa.binary())
    runs_by_text = list_array_from_offsets(
        runs, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )
    return pa.StructArray.from_arrays([runs_by_text, collapsed], ["runs", "collapsed"])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split space-terminated texts into a flat array of words, and return it with each text's offset into it."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return binary_array_from_offsets(
        data[in_word], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, text_offsets)
