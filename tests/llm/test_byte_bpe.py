import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from strandfront.llm import queries
from strandfront.llm.byte_bpe import (
    RankFile,
    decode,
    encode,
    encode_texts,
    pack_token_ids,
)
from strandfront.llm.seams import MergeTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
WORD_STRATEGY = st.text("ab", min_size=1, max_size=40).map(str.encode)


@pytest.fixture(scope="module")
def tokenizer():
    return RankFile.load(queries.RANK_FILE)


def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_reference_encoder(ranks, texts):
    actual = encode_texts(
        pa.array(texts), MergeTable(ranks), RankFile(ranks).spellings()
    ).to_pylist()
    assert actual == list(map(library(ranks).encode_ordinary, texts))


def test_encode_matches_tiktoken_on_fuzzed_texts(tokenizer):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x85\xa0 \x1c'.-_=09aeinstéß語😀",
        "  ",
        "'s",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    assert_matches_reference_encoder(
        tokenizer.ranks,
        ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)],
    )


def test_pretokenization_matches_tiktoken_across_unicode_scripts(tokenizer):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC00),
        *range(0xF900, 0x20000, 3),
        *range(0x20000, 0x40000, 97),
    ]
    assert_matches_reference_encoder(
        tokenizer.ranks, [f"{chr(code_point)}'s" for code_point in code_points]
    )


def test_encodes_batch_of_empty_strings(tokenizer):
    assert_matches_reference_encoder(tokenizer.ranks, ["", ""])


def test_encodes_very_long_pretokens(tokenizer):
    random_word = "".join(random.Random(0).choices("etaoinsh", k=50_000))
    assert_matches_reference_encoder(
        tokenizer.ranks,
        [" " + "a" * 100_001, "." * 70_000, " " * 30_000 + "x", random_word],
    )


@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
    WORD_STRATEGY,
    WORD_STRATEGY,
    WORD_STRATEGY,
)
def test_join_is_associative_and_matches_full_encoding_for_any_ranks(
    tokens, first, second, third
):
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    merge_table = MergeTable(ranks)
    data = np.frombuffer(first + second + third, np.uint8)
    bounds = np.cumsum([0, len(first), len(second), len(third)])
    for join_order in ([[0, 1, 2], [0, 2, 3]], [[1, 2, 3], [0, 1, 3]]):
        joined = merge_table.merge(data, bounds)
        for bound_indices in join_order:
            merge_table.join(data, joined, *bounds[bound_indices, None])
        assert joined.tolist() == merge_table.merge(data, bounds[[0, 3]]).tolist()
    assert_matches_reference_encoder(
        ranks, ["", first.decode(), (first + second + third).decode()]
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 600_000), "twice", "twice"]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "TOKEN_IDS", "decoded"
    )
    rows = by_id(decode(encode(documents_df, tokenizer), tokenizer))
    assert [row.token_ids for row in rows] == library(
        tokenizer.ranks
    ).encode_ordinary_batch([t or "" for t in texts])
    assert [(row.text, row.decoded.decode(), row.x) for row in rows] == [
        (text, text or "", "x") for text in texts
    ]
    assert decode(encode(documents_df.limit(0), tokenizer), tokenizer).collect() == []


def test_invalid_utf8_round_trips(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61ff20c3206280') AS text")
    assert decode(
        encode(invalid_utf8_df, tokenizer), tokenizer
    ).first().decoded == bytes.fromhex("61ff20c3206280")


def test_decode_and_pack_handle_null_and_unknown_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([104, None, 999, 105, -1],)], "token_ids array<int>"
    )
    rows = (
        decode(token_ids_df, RankFile(BYTE_RANKS))
        .select("decoded", pack_token_ids())
        .collect()
    )
    assert rows == [
        (b"", b""),
        (b"", b""),
        (b"hi", struct.pack("<4i", 104, 999, 105, -1)),
    ]


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 7}])
def test_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError):
        RankFile(ranks)


def test_byte_token_report_on_sample_documents(spark, sample_tables, tokenizer):
    texts = [row["text"] for row in read_sample_rows(sample_tables, "documents")]
    rows = by_id(queries.byte_token_report(spark, sample_tables))
    for row, text, ids in zip(
        rows, texts, library(tokenizer.ranks).encode_ordinary_batch(texts), strict=True
    ):
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert row[1:] == (len(ids), *digests)
