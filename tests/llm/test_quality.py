import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from strandfront.llm import quality, queries
from strandfront.llm.quality import (
    REPORT_COLUMNS,
    filter_quality,
    fit_quality_model,
    score_quality,
)
from strandfront.plans.limits import BROADCAST_ROWS, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def is_junk(doc_id):
    return doc_id % 7 == 0


@pytest.fixture(scope="module")
def corpus(spark):
    # Junk documents are synthetic: prose deliberately corrupted with noisy separators.
    noise_separators = [" | ", "### ", "!! "]
    texts = [
        generate_prose(n, 25 + n % 200).replace(
            " ", noise_separators[n % 3] if is_junk(n) else " "
        )
        for n in range(600)
    ]
    return make_documents_df(spark, texts)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(not is_junk(n))) for n in range(300)]
    return spark.createDataFrame([*rows, (None, 1), (1, None), (2, 1)], LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_quality_model(corpus, labels)


def test_base_counts_match_brute_force(spark, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "é#\n"], [8, 8, 1], k=rng.randint(1, 90)))
        for _ in range(300)
    ]
    boundary_text = " ".join(map(str, [*range(9), *range(100, 142), *range(9)]))
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        boundary_text,
        boundary_text.replace("100 ", ""),
        generate_prose(0, 60_000) * 2,
    ]
    rows = by_id(score_quality(make_documents_df(spark, texts), model))
    assert [row[2:8] for row in rows] == list(map(base_counts, texts))
    assert not any(row.kept for row in rows if row.base_failed)


def test_classifies_unlabelled_documents_correctly(corpus, model):
    for row in score_quality(corpus.filter("doc_id >= 300"), model).collect():
        assert row.kept != is_junk(row.doc_id)


def test_model_is_independent_of_partitioning(corpus, labels, model):
    assert fit_quality_model(corpus.repartition(5), labels.repartition(2)) == model


def test_score_is_mean_weight_of_hashed_ngrams(spark, model):
    def get_ngram_weight(*parts):
        hash_value = 42
        for part in parts:
            hash_value = xxhash.xxh64_intdigest(part.encode(), hash_value)
        return model.weights[hash_value % len(model.weights)]

    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 300),
        generate_prose(2, 50).replace(" ", " | "),
    ]
    for text, row in zip(
        texts, by_id(score_quality(make_documents_df(spark, texts), model)), strict=True
    ):
        tokens = re.findall(r"[A-Za-z0-9\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", text or "")
        total = sum(
            get_ngram_weight(token) + get_ngram_weight(prev_token, token)
            for prev_token, token in zip(["", *tokens], tokens)
        )
        assert row.score == pytest.approx(total / 2000 / max(len(tokens), 1))


@pytest.mark.parametrize(
    "rows, broadcast_rows", [(0, 500_000), (310_000, 500_000), (0, 2)]
)
def test_training_deduplicates_documents_regardless_of_table_size(
    spark, corpus, labels, model, rows, broadcast_rows
):
    unlabelled_df = corpus.filter("doc_id BETWEEN 400 AND 410")
    duplicates_df = unlabelled_df.selectExpr(
        "explode(sequence(1001L, IF(doc_id = 400, 4000, 1002))) AS doc_id", "text"
    )
    padding_df = spark.range(10_000, 10_000 + rows).selectExpr("id", "''")
    with settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        assert (
            fit_quality_model(corpus.union(duplicates_df).union(padding_df), labels)
            == model
        )


def test_tie_break_selects_lowest_threshold():
    steps = np.array([-20, 30])
    counts = np.array([1, 1])
    assert quality._best_threshold(steps, counts, counts) == -0.2


def test_keeps_heavily_duplicated_high_quality_document(spark, corpus, labels):
    duplicates_df = spark.range(1000, 1300).selectExpr(
        "id AS doc_id", f"'{generate_prose(-1, 100)}' AS text"
    )
    assert (
        filter_quality(
            duplicates_df, fit_quality_model(corpus.union(duplicates_df), labels)
        ).count()
        == 300
    )


def test_filter_matches_report_and_preserves_columns(spark, corpus, labels):
    documents_df = corpus.union(corpus.filter("doc_id < 9")).union(
        make_documents_df(spark, EDGE_CASE_TEXTS)
    )
    documents_df = with_conflicting_columns(
        documents_df, "KEPT", "score", "target", "quality", "tokens"
    )
    model = fit_quality_model(documents_df, labels, sample_size=200)
    filtered_df = filter_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    expected_df = score_quality(documents_df, model).filter("kept")
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        row.doc_id for row in expected_df.collect()
    )


def test_applies_only_base_rules_without_labels(spark, corpus, labels):
    assert (
        filter_quality(corpus, fit_quality_model(corpus, labels.limit(0))).count()
        == 600
    )
    empty_df = make_documents_df(spark, [])
    assert score_quality(empty_df, fit_quality_model(empty_df, labels)).count() == 0


def test_quality_report_on_sample_documents(spark, sample_tables):
    report_df = queries.quality_report(spark, sample_tables)
    assert_no_python_udfs(report_df)
    assert report_df.columns == ["doc_id", *REPORT_COLUMNS]
    rows = by_id(report_df)
    assert [row[1:7] for row in rows] == [
        base_counts(row["text"]) for row in read_sample_rows(sample_tables, "documents")
    ]
    labelled_rows = [
        (rows[label["doc_id"]], label["quality"])
        for label in read_sample_rows(sample_tables, "labels")
    ]
    assert all(
        row.kept == expected for row, expected in labelled_rows if not row.base_failed
    )
