import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from strandfront.llm.periodic_runs import find_runs
from strandfront.llm.queries import run_report
from strandfront.llm.synchronising import runs_in, synchronising_positions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for every run by trying each period, keeping the smallest period per span."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.flatnonzero(
            np.r_[True, symbols[period:] != symbols[:-period], True]
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def expected_report(words):
    runs = brute_force_runs(np.array(words, object))
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_repetitive_sequence(rng, depth):
    """Generate nested periodic runs, some just below the length threshold or with one mutated symbol."""
    if depth == 0:
        return rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 9))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_repetitive_sequence(rng, rng.randrange(depth))
    ]
    repeated = (unit * 7)[: max(0, len(unit) * rng.randint(3, 6) + rng.randint(-2, 2))]
    if repeated and rng.random() < 0.3:
        repeated[rng.randrange(len(repeated))] = 5
    return (
        generate_repetitive_sequence(rng, 0)
        + repeated
        + generate_repetitive_sequence(rng, 0)
        if rng.random() < 0.6
        else repeated
    )


@pytest.mark.parametrize("together", [1, 500])
def test_sequence_runs_match_brute_force(together):
    rng = random.Random(together)
    for _ in range(1500 // together):
        sequences = [
            generate_repetitive_sequence(rng, rng.randint(0, 3))
            for _ in range(together)
        ]
        symbols = np.array(
            [symbol for sequence in sequences for symbol in sequence], np.int32
        )
        actual = runs_in(symbols, np.cumsum([0, *map(len, sequences)]))
        expected = [
            [i, *run]
            for i, sequence in enumerate(sequences)
            for run in brute_force_runs(sequence, 4)
        ]
        assert actual.T.tolist() == expected


def test_synchronising_positions_are_sparse_and_locally_consistent():
    symbols = np.random.default_rng(0).permutation(5000)
    positions = synchronising_positions(
        np.r_[symbols, 7777, symbols], np.zeros(10_001, bool), 32
    )
    first = positions[positions < 4900]
    second = positions[(positions > 5000) & (positions < 9901)]
    assert first.tolist() == (second - 5001).tolist()
    assert np.diff(first).max() <= 32 and len(first) < 3 * 4900 / 32


def test_run_report_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = ["a", "A", "é", "😀", "a\xa0", "ab"]
    sequences = [
        generate_repetitive_sequence(rng, rng.randint(0, 3)) for _ in range(300)
    ]
    texts = [
        "".join(
            vocabulary[symbol] + rng.choice([" ", "\n", " \t"]) for symbol in sequence
        )
        for sequence in sequences
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b " * 6 + "c " * 6,
        "x " * 8 + "y " * 8,
        "x " * 8 + "y " * 8,
    ]
    rows = by_id(run_report(make_documents_df(spark, texts)))
    assert [row[1:] for row in rows] == [
        expected_report(split_words(text)) for text in texts
    ]


def test_handles_very_long_texts_and_periods(spark):
    passage = " ".join(map(str, range(100_000)))
    rows = by_id(
        find_runs(
            make_documents_df(
                spark, [f"start {(passage + ' ') * 5}end", "la " * 500_000]
            )
        )
    )
    assert [row.runs for row in rows] == [[(1, 500_000, 100_000)], [(0, 500_000, 1)]]
    assert [row.collapsed for row in rows] == [f"start {passage} end", "la"]


def test_handles_custom_thresholds_conflicting_columns_and_empty_input(spark):
    documents_df = make_documents_df(
        spark, ["a b " * 5 + "c " * 7, generate_prose(0, 9), None]
    )
    documents_df = with_conflicting_columns(documents_df, "Runs", "collapsed", "start")
    rows = by_id(find_runs(documents_df, least_repeats=6, least_words=4))
    assert [(row.runs, row.start) for row in rows] == [
        ([(10, 7, 1)], "start"),
        ([], "start"),
        ([], "start"),
    ]
    assert find_runs(documents_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(documents_df, least_repeats=3)
