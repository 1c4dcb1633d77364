import re

from pyspark.sql.functions import col, lit, repeat

from strandfront.llm.columns import text_or_empty
from strandfront.llm.spans import regex_match_spans, replace_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, make_documents_df


def test_span_offsets_match_python_regex(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("😀 ab" * count for count in (1, 2, 3, 4, 5, 8, 9, 1000)),
    ]
    rows = by_id(
        make_documents_df(spark, texts).withColumn(
            "found", regex_match_spans(text_or_empty("text"), "[a-z]+")
        )
    )
    for text, row in zip(texts, rows, strict=True):
        expected = [
            (*match.span(), match[0]) for match in re.finditer("[a-z]+", text or "")
        ]
        assert [span[:3] for span in row.found] == expected


def test_merges_overlapping_spans_and_replaces_adjacent_spans_separately(spark):
    cases = [
        (
            "😀﻿23456789",
            [(5, 7, "c"), (2, 4, "a"), (2, 6, "b"), (7, 8, "d"), (0, 1, "e")],
            "e﻿bd89",
        ),
        ("whole", [(0, 5, "a"), (1, 2, "b")], "a"),
        ("none", [], "none"),
        (None, [], None),
    ]
    cases_df = spark.createDataFrame(
        cases,
        "text string, spans array<struct<start int, end int, by string>>, want string",
    )
    for row in cases_df.withColumn(
        "cut", replace_spans(col("text"), col("spans"), lambda span: span.by)
    ).collect():
        assert row.cut == row.want


def test_replaces_large_number_of_spans(spark):
    text_col = repeat(lit("é 12 "), 100_000)
    replaced_col = replace_spans(
        col("text"), regex_match_spans(col("text"), "[0-9]+"), lambda span: lit("#")
    )
    assert (
        spark.range(1).select(text_col.alias("text")).select(replaced_col).first()[0]
        == "é # " * 100_000
    )
