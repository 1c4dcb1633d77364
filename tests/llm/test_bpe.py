import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strandfront.llm import queries
from strandfront.llm.bpe import decode, encode, encode_texts
from strandfront.llm.minimum_trees import MinSegmentTrees
from strandfront.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    "  ",
    " ",
    "\n",
    "́",
    "Σ",
    "</w>",
    "aaa",
]


@cache
def both(file):
    return Vocabulary.load(file), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], file))
    )


def test_segment_tree_returns_leftmost_minimum_after_each_update():
    rng = np.random.default_rng(0)
    values = rng.integers(5, size=(6, 16))
    rows = np.arange(6)
    trees = MinSegmentTrees(values)
    for _ in range(50):
        columns = rng.integers(16, size=6)
        values[rows, columns] = rng.integers(9, size=6)
        trees.update((rows * 16 + columns)[1:], values[rows, columns][1:])
        trees.update_one(columns[0], values[0, columns[0]])
        assert np.array_equal(
            trees.minimum(rows), [values.min(axis=1), rows * 16 + values.argmin(axis=1)]
        )


@pytest.mark.parametrize("file", [WORDS, BYTES])
@examples(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=8) | st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_hf_tokenizers_on_arbitrary_text(file, texts):
    vocabulary, hf_tokenizer = both(file)
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == expected


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_pretokenization_matches_hf_tokenizers_on_one_and_two_byte_characters(file):
    vocabulary, hf_tokenizer = both(file)
    texts = [
        "{0} A{0}b?! {0}. a{0}  b{0}\n\n{0}\nc {0}".format(chr(code_point))
        for code_point in range(0x800)
    ]
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == expected


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_encode_and_decode_match_hf_tokenizers_on_edge_cases_and_long_texts(
    spark, file
):
    vocabulary, hf_tokenizer = both(file)
    long_word = "".join(random.Random(0).choices("etaoin", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(FRAGMENTS),
        generate_prose(0, 100_000),
        long_word,
        "a" * 4096,
        "=" * 999,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "DECODED"
    )
    for text, row in zip(
        texts, by_id(decode(encode(documents_df, vocabulary), vocabulary)), strict=True
    ):
        assert (
            row.token_ids
            == hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert row.decoded == hf_tokenizer.decode(
            row.token_ids, skip_special_tokens=False
        )
        assert file == WORDS or row.decoded == (text or "")


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    vocabulary, hf_tokenizer = both(BYTES)
    truncated_ids = hf_tokenizer.encode("😀").ids[:1]
    rows = [(0, None), (1, [64, None, -7, 10**6, 65]), (2, truncated_ids)]
    token_ids_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert [row.decoded for row in by_id(decode(token_ids_df, vocabulary))] == [
        "",
        "ab",
        hf_tokenizer.decode(truncated_ids),
    ]


def test_with_tokens_preserves_duplicate_rows_and_handles_empty_input(spark):
    documents_df = make_documents_df(spark, ["a"])
    assert [
        row.n_tokens
        for row in queries.with_tokens(documents_df.union(documents_df)).collect()
    ] == [1, 1]
    assert queries.with_tokens(documents_df.limit(0)).count() == 0


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(both(WORDS)[1].to_str())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="model is not supported"):
        Vocabulary.load("other.json", str(tmp_path))


def test_token_report_on_sample_documents(spark, sample_tables):
    hf_tokenizer = both(WORDS)[1]
    rows = by_id(queries.token_report(spark, sample_tables))
    for document, row in zip(
        read_sample_rows(sample_tables, "documents"), rows, strict=True
    ):
        ids = hf_tokenizer.encode(document["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert row == (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
