import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from strandfront.llm import queries
from strandfront.llm.secrets import (
    find_secrets,
    fit_secret_model,
    generate_labelled_samples,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
# These credential fragments are synthetic test data.
SECRET_KEYWORDS = [
    "password",
    "PassWd",
    "SECRET",
    "token",
    "to\N{KELVIN SIGN}en",
    "api_key",
    "ApiKey",
]
FRAGMENTS = [
    *SECRET_KEYWORDS,
    *"'\"=:é😀",
    "abc",
    "hunter22",
    "AKIA",
    "EXAMPLE0",
    "0123456789ab",
]


def find_rule_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        generate_labelled_samples(
            make_documents_df(
                spark, [*EDGE_CASE_TEXTS, *(generate_prose(n, 60) for n in range(50))]
            )
        )
    )


def test_rule_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices([*FRAGMENTS, " ", "="], k=80)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdef",
        "a" * 300_000,
        "token" + " " * 300_000,
        "AKIA" + "EXAMPLE0" * 2,
    ]
    rows = by_id(find_secrets(make_documents_df(spark, texts), model))
    for text, row in zip(texts, rows, strict=True):
        assert [
            (span.kind, span.start, span.end)
            for span in row.secrets
            if span.kind != "random"
        ] == find_rule_spans(text)
        assert [span.start for span in row.secrets] == sorted(
            span.start for span in row.secrets
        )
    assert {span.kind for row in rows for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(500)
    ]
    java_method_names = [
        method.getName()
        for method in spark._jsparkSession.sessionState().conf().getClass().getMethods()
    ]
    identifiers = sorted(
        {
            name
            for name in [*java_method_names, *dir(F), *dir(pytest)]
            if len(name) >= 20
        }
    )
    assert len(identifiers) > 150
    rows = by_id(find_secrets(make_documents_df(spark, [*keys, *identifiers]), model))
    assert sum(bool(row.secrets) for row in rows[: len(keys)]) >= 0.98 * len(keys)
    assert sum(bool(row.secrets) for row in rows[len(keys) :]) <= 0.01 * len(
        identifiers
    )


def test_model_learns_from_provided_labels(spark):
    samples = [
        ("abab" * 50, True),
        ("cdcd" * 50, False),
        (None, True),
        ("", False),
        ("é😀", True),
        ("ab", None),
    ]
    fitted_model = fit_secret_model(
        spark.createDataFrame(samples, "value string, random boolean")
    )
    positive_score, negative_score, short_score = (
        spark.range(1)
        .select(*(fitted_model.score(lit(text)) for text in ("baba", "dcdc", "a")))
        .first()
    )
    assert positive_score > 0 > negative_score and short_score == 0


def test_redaction_masks_only_secret_values(spark, model):
    # These credentials are synthetic test data.
    clean_text = (
        "id 123e4567-e89b-12d3-a456-426614174000 in src/main/resources/application"
    )
    texts = [
        'é password = "hunter22" and xK9fQ2mZp7LwR4vB8nT1yH6c.',
        clean_text,
        None,
        "",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "secrets", "start", "draw"
    )
    rows = by_id(redact_secrets(documents_df, model))
    assert [row.text for row in rows] == [
        'é password = "[SECRET]" and [SECRET].',
        clean_text,
        None,
        "",
    ]
    assert [row[2:] for row in rows] == [row[2:] for row in by_id(documents_df)]


def test_preserves_duplicate_rows_and_handles_empty_input(spark, model):
    documents_df = with_conflicting_columns(make_documents_df(spark, ["x"]), "SECRETS")
    assert [
        row.secrets
        for row in find_secrets(documents_df.union(documents_df), model).collect()
    ] == [[], []]
    empty_df = make_documents_df(spark, [])
    assert (
        find_secrets(
            empty_df, fit_secret_model(generate_labelled_samples(empty_df, 10).limit(0))
        ).count()
        == 0
    )


def test_secret_scan_on_sample_documents(spark, sample_tables):
    report_df = queries.secret_scan(spark, sample_tables)
    assert_no_python_udfs(report_df)
    for document, row in zip(
        read_sample_rows(sample_tables, "documents"), by_id(report_df), strict=True
    ):
        spans = find_rule_spans(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = tuple(sum(span[0] == rule[0] for span in spans) for rule in RULES)
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
