import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from strandfront.llm import queries
from strandfront.llm.decontamination import (
    ITEM_BLOCK_BYTES,
    SHARD_BYTES,
    find_leaks,
    remove_leaks,
)
from strandfront.llm.fm_index import FMIndex
from strandfront.plans.limits import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
SYMBOL_STRATEGY = st.integers(1, 3)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, items, window=10):
    """Yield each text's word count, its contaminated words and the ids of the matching benchmark items."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), [words[i] for i in sorted(hit_positions)], sorted(
            map(str, item_ids - {None})
        )


@examples(deadline=None, database=None)
@given(
    st.lists(st.lists(SYMBOL_STRATEGY, max_size=70), min_size=1, max_size=4),
    st.lists(SYMBOL_STRATEGY, min_size=1, max_size=4),
)
def test_fm_index_locate_matches_linear_scan(documents, pattern):
    symbols = [
        symbol
        for document in [*documents, *documents, [1, 2, 3]]
        for symbol in [*document, 0]
    ]
    index = FMIndex(np.array(symbols, np.int32))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "limits", [{}, {SHARD_BYTES.key: 500, ITEM_BLOCK_BYTES.key: 400}]
)
def test_find_leaks_matches_brute_force_with_single_and_multiple_blocks(spark, limits):
    rng = random.Random(0)

    def make_text(length):
        words = rng.choices(["a", "A", "b", "é", "É", "7😀"], k=length)
        return "".join(word + rng.choice([" ", ", ", "_\n"]) for word in words)

    items = [(item_id, make_text(rng.randint(3, 14))) for item_id in range(25)]
    items += [
        (30, None),
        (31, " ,"),
        (None, "two WORDS"),
        (32, "One"),
        (33, "one"),
        items[0],
        (1, "same line"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randint(0, 60)) for _ in range(200)),
        make_text(50_000),
        "one " * 5000,
    ]
    with settings(spark, limits):
        rows = by_id(
            find_leaks(
                make_documents_df(spark, texts),
                spark.createDataFrame(items, ITEMS_SCHEMA),
                window=5,
            )
        )
    for row, (n_words, hit_words, item_ids) in zip(
        rows, brute_force_contamination(texts, items, 5), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_words),
            item_ids,
        )
        assert [
            word
            for span in row.leaks
            for word in words_of(row.text[span.start : span.end])
        ] == hit_words


def test_remove_leaks_redacts_passages_and_leaves_no_matches(spark):
    passage = generate_prose(0, 12).strip(",.")
    parts = passage.split(" ", 6)
    nested = f"{' '.join(parts[:6])} {passage} {parts[6]}"
    texts = [
        f"Déjà 😀 {passage.upper()}, vu.",
        f" {passage}!",
        "clean",
        None,
        "",
        nested,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "leaks", "n_hit"
    )
    benchmark_df = spark.createDataFrame([(1, passage)], ITEMS_SCHEMA)
    cleaned_df = remove_leaks(documents_df, benchmark_df)
    assert cleaned_df.columns == documents_df.columns
    assert [row[:2] for row in by_id(cleaned_df)[:4]] == [
        (0, "Déjà 😀 […], vu."),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]
    assert [row.n_hit for row in find_leaks(cleaned_df, benchmark_df).collect()] == [
        0
    ] * 5


def test_handles_empty_inputs_and_duplicate_rows(spark):
    documents_df = make_documents_df(spark, ["a b"])
    benchmark_df = spark.createDataFrame([(1, "b")], ITEMS_SCHEMA)
    assert [
        row.n_hit
        for row in find_leaks(documents_df.union(documents_df), benchmark_df).collect()
    ] == [1, 1]
    assert find_leaks(documents_df, benchmark_df.limit(0)).first()[2:] == (2, 0, [], [])
    assert find_leaks(make_documents_df(spark, [None]), benchmark_df).first()[2:] == (
        0,
        0,
        [],
        [],
    )
    assert remove_leaks(documents_df.limit(0), benchmark_df).count() == 0


def test_contamination_report_on_sample_documents(spark, sample_tables):
    texts = [row["text"] for row in read_sample_rows(sample_tables, "documents")]
    items = [
        tuple(row.values()) for row in read_sample_rows(sample_tables, "benchmark")
    ]
    expected = [
        (
            n_words,
            len(hit_words),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_words),
        )
        for n_words, hit_words, item_ids in brute_force_contamination(texts, items)
    ]
    assert [
        row[1:] for row in by_id(queries.contamination_report(spark, sample_tables))
    ] == expected
    assert any(row[-1] for row in expected)
