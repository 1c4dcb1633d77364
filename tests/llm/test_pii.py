import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from strandfront.llm import queries
from strandfront.llm.pii import (
    BASE_KINDS,
    estimate_reliabilities,
    find_pii,
    fit_pii_model,
    redact_pii,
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

# All people, numbers and addresses in this file are synthetic test data.
FRAGMENTS = "@ . . - + +1 ( ) a_b ex.org 1 25 255 256 007 1.2.3 4111 4111111111111111 555-0100 é 😀".split()
REDACTION_CASES = {
    "Write to jo@example.org or +1 (555) 010-0199.": "Write to [EMAIL] or [PHONE].",
    "😀 4111 1111 1111 1111 from 203.0.113.7": "😀 [CARD] from [IP]",
    "Yesterday Maria Quillfeather met Dr. Zorblat Fenwick.": "Yesterday [NAME] met Dr. [NAME].",
    "Call me at 555 010 0199, or (555) 010-0123.": "Call me at [TELEPHONE], or [TELEPHONE].",
    "SSN 219-09-9999, born on 1970-01-31": "SSN [SSN], born on [BIRTHDATE]",
    "She lives at 12 Imaginary Lane now": "She lives at [ADDRESS] now",
    "Pay DE89 3704 0044 0532 0130 00 soon": "Pay [IBAN] soon",
    "jo [at] example [dot] org": "[MAILBOX]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0, or the General Public License.",
    "Published on 2020-01-31 in New York; order 555 010 0199; build 1.2.3.999.",
    "The number 9876543210987651 of 000-12-3456 Very Large Things.",
    generate_prose(0, 200),
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(terms) <= 19 and sum(terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    candidates = (
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in candidates if RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        make_documents_df(
            spark, [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 20
        )
    )


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices([*FRAGMENTS, " ", " "], k=50)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *REDACTION_CASES,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000000000000001.2.3.4",
    ]
    rows = by_id(find_pii(make_documents_df(spark, texts), model))
    for text, row in zip(texts, rows, strict=True):
        assert [span[:3] for span in row.pii if span.base] == find_base_spans(text)
    assert {span.kind for row in rows[:1500] for span in row.pii if span.base} == set(
        BASE_KINDS
    )


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        unit * 100_000 + " @ (" for unit in ("1", "1 ", "a", "a.", "Aa", "1.", "+1")
    ] + ["a@b" + ".c" * 100_000]
    rows = by_id(find_pii(make_documents_df(spark, texts), model))
    assert [len(row.pii) for row in rows] == [0, 0, 0, 0, 0, 25_000, 0, 1]


def test_redacts_pii_and_preserves_non_pii_text(spark, model):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*REDACTION_CASES, *NON_PII_TEXTS, None, ""]),
        "pii",
        "features",
    )
    rows = by_id(redact_pii(documents_df, model))
    assert [row.text for row in rows] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
        None,
        "",
    ]
    assert [row[2:] for row in rows] == [row[2:] for row in by_id(documents_df)]


def test_detects_extended_pii_kinds_in_held_out_texts(spark, model):
    rng = random.Random(1)

    def random_int(low, high):
        return rng.randint(low, high)

    def random_word():
        return "".join(rng.choices(["ka", "lo", "ven", "dri", "mus"], k=3)).title()

    case_factories = [
        lambda: (
            "telephone",
            "our phone is ",
            f"({random_int(200, 999)}) 555-01{random_int(10, 99)}",
        ),
        lambda: (
            "ssn",
            "social security no. ",
            f"{random_int(100, 665)}-{random_int(10, 99)}-{random_int(1000, 9999)}",
        ),
        lambda: (
            "birthdate",
            "date of birth: ",
            f"{random_int(1, 28)}.{random_int(1, 12)}.{random_int(1930, 2010)}",
        ),
        lambda: (
            "address",
            "please deliver to ",
            f"{random_int(1, 999)} {random_word()} Street",
        ),
        lambda: ("mailbox", "mail ", f"{random_word().lower()} (at) example (dot) com"),
        lambda: ("name", "signed, ", f"{random_word()} {random_word()}"),
    ]
    cases = [factory() for factory in case_factories for _ in range(40)]
    pii_texts = [
        f"{prefix}{value} and {generate_prose(i, 20)}"
        for i, (_, prefix, value) in enumerate(cases)
    ]
    clean_texts = [
        f"updated {random_int(2000, 2020)}-03-14 in {random_word()}, {generate_prose(i, 40)}"
        for i in range(200)
    ]
    rows = by_id(find_pii(make_documents_df(spark, pii_texts + clean_texts), model))
    spans = [
        [(span.kind, row.text[span.start : span.end]) for span in row.pii]
        for row in rows
    ]
    detected_counts = Counter(
        kind
        for (kind, _, value), doc_spans in zip(cases, spans)
        if (kind, value) in doc_spans
    )
    assert all(
        detected_counts[kind] >= 0.9 * 40 for kind, _, _ in cases
    ), detected_counts
    assert not any(row.pii for row in rows[len(cases) :])


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.65])
    true_labels = rng.choice([-1, 1], size=(100_000, 1))
    votes = np.where(
        rng.random((100_000, 3)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((100_000, 3)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_outvoted_labeler_gets_low_reliability(spark):
    model = fit_pii_model(
        make_documents_df(
            spark, ["card 9876543210987651", "order 4111111111111111"] * 200
        )
    )
    assert (
        model.reliabilities["card", "context"]
        < 0.6
        < 0.9
        < model.reliabilities["card", "format"]
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, ["jo@example.org"]), "PII"
    )
    untrained_model = fit_pii_model(documents_df.limit(0))
    assert [
        len(row.pii)
        for row in find_pii(documents_df.union(documents_df), untrained_model).collect()
    ] == [1, 1]
    assert find_pii(documents_df.limit(0), untrained_model).count() == 0


def test_pii_scan_on_sample_documents(spark, sample_tables):
    report_df = queries.pii_scan(spark, sample_tables)
    assert_no_python_udfs(report_df)
    for document, row in zip(
        read_sample_rows(sample_tables, "documents"), by_id(report_df), strict=True
    ):
        spans = find_base_spans(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = tuple(sum(span[0] == kind for span in spans) for kind in RULES)
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
