"""Personal data, found by weak supervision with SQL functions alone.

Labelers vote on every candidate span of the corpus. From how often they agree, expectation-maximisation
estimates how reliable each is, without any labelled data; the resulting chances then train a logistic
classifier over the votes and the shape of a span (Ratner et al., "Data Programming", 2016). Both models see
only counts per combination of features, of which there are a few thousand at most, whatever the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    length,
    lit,
    struct,
    transform,
    upper,
    when,
)

from strandfront.llm.columns import (
    let,
    lookup_table,
    named,
    text_or_empty,
    with_struct_fields,
)
from strandfront.llm.pii_labelers import PII_KINDS, PiiKind
from strandfront.llm.spans import regex_match_spans, replace_spans

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.base)
LABELERS = ("format", "gazetteer", "context")

_CONTEXT_CHARACTERS = 48
# The values of a candidate's features: its kind, three votes, and three facts about its shape.
_FEATURE_SIZES = (len(PII_KINDS), 3, 3, 3, 2, 2, 2)
# Before any evidence a labeler is taken to be right this often, as firmly as by so many observations.
_PRIOR_RELIABILITY, _PRIOR_WEIGHT = 0.85, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_PROBABILITY_SCALE = 1_000_000


@dataclass(frozen=True)
class PiiModel:
    """How often each labeler of each kind is right, and the classifier's chance for every combination of features."""

    reliabilities: dict[tuple[str, str], float]
    chances: tuple[int, ...]
    threshold: float


def fit_pii_model(
    documents: DataFrame, threshold: float = 0.75, text: str = "text"
) -> PiiModel:
    """Let the labelers vote on all candidates in ``documents``, and fit both models to the counts.

    Labelers that never vote together, as in an empty table, keep their prior reliability.
    """
    features = documents.select(
        explode(_extract_candidates(text_or_empty(text)).features).alias("features")
    )
    counts = np.zeros(math.prod(_FEATURE_SIZES))
    for combination, count in features.groupBy("features").count().collect():
        counts[combination] = count

    kinds, *others = np.indices(_FEATURE_SIZES).reshape(len(_FEATURE_SIZES), -1)
    own_votes = np.transpose(others[:3]) - 1
    shapes = np.transpose(others[3:]) - 0.5
    votes = (np.eye(len(PII_KINDS))[kinds][:, :, None] * own_votes[:, None, :]).reshape(
        len(counts), -1
    )
    reliabilities = estimate_reliabilities(votes[counts > 0], counts[counts > 0])
    log_odds = np.log(reliabilities / (1 - reliabilities))

    inputs = np.hstack([votes, shapes])
    start = np.append(log_odds, np.zeros(shapes.shape[1]))
    weights = _fit_classifier(
        inputs[counts > 0],
        _sigmoid(votes @ log_odds)[counts > 0],
        counts[counts > 0],
        start,
    )
    names = [(kind.name, labeler) for kind in PII_KINDS for labeler in LABELERS]
    chances = np.rint(_sigmoid(inputs @ weights) * _PROBABILITY_SCALE).astype(int)
    return PiiModel(
        dict(zip(names, reliabilities.tolist())), tuple(chances.tolist()), threshold
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes, by expectation-maximisation.

    ``votes`` has a column per labeler and a row per pattern of 1, -1 and 0; ``counts`` tells how often each
    pattern occurred. Labelers are taken to err independently, and a lone vote tells nothing about its labeler.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(1000):
        chances = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        right = (weights * chances) @ (votes > 0) + (weights * (1 - chances)) @ (
            votes < 0
        )
        share = (right + _PRIOR_WEIGHT * _PRIOR_RELIABILITY) / (
            weights @ np.abs(votes) + _PRIOR_WEIGHT
        )
        earlier = reliabilities
        reliabilities = share.clip(*_RELIABILITY_RANGE)
        if np.allclose(earlier, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities


def pii_spans(text: Column, model: PiiModel) -> Column:
    """The personal data of a text, by kind and then by start, as spans with ``kind``, ``base`` and ``chance``.

    A base span is a well-formed e-mail address, IPv4 address, card number or international phone number, and
    is always reported. Any other candidate is reported if its chance reaches the model's threshold.
    """
    table = lookup_table(model.chances)

    def judged(span: Column) -> Column:
        return span.withField(
            "chance", table[span.features] / _PROBABILITY_SCALE
        ).dropFields("features")

    return F.filter(
        transform(_extract_candidates(text), judged),
        lambda span: span.base | (span.chance >= model.threshold),
    )


def find_pii(documents: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add ``pii``, the ``pii_spans`` of every row, in place of any column of that name.

    A null or empty text has none, and one of any length is scanned whole. Rows are scanned one by one, so repeated
    rows stay and no rows give no rows.
    """
    return with_struct_fields(
        documents, struct(pii_spans(text_or_empty(text), model)), ["pii"]
    )


def redact_pii(documents: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Replace every span by its kind, as in ``[EMAIL]``. A null text stays null, and no other column changes."""
    spans = pii_spans(text_or_empty(text), model)
    return documents.withColumn(
        text,
        replace_spans(
            named(text),
            spans,
            lambda span: concat(lit("["), upper(span.kind), lit("]")),
        ),
    )


def _extract_candidates(text: Column) -> Column:
    """The matches of all kinds' patterns, each with the number of its combination of ``features``."""
    marks = list(dict.fromkeys(kind.mark for kind in PII_KINDS))

    def of_kind(kind: PiiKind, marked: Column) -> Column:
        found = regex_match_spans(
            when(marked, text).otherwise(""), kind.pattern, _CONTEXT_CHARACTERS
        )
        return transform(
            found,
            lambda match: let(
                kind.by_format(match.value), lambda vote: _span(kind, match, vote)
            ),
        )

    return let(
        array(*(text.rlike(mark) for mark in marks)),
        lambda present: concat(
            *(of_kind(kind, present[marks.index(kind.mark)]) for kind in PII_KINDS)
        ),
    )


def _span(kind: PiiKind, match: Column, well_formed: Column) -> Column:
    votes = well_formed, kind.by_gazetteer(match.value), kind.by_context(match.before)
    shapes = (
        length(match.value) > 14,
        match.value.rlike("[ -]"),
        match.before.rlike(r"[:=] *\z"),
    )
    values = [coalesce(2 * vote.cast("int"), lit(1)) for vote in votes] + [
        fact.cast("int") for fact in shapes
    ]
    features = lit(PII_KINDS.index(kind))
    for size, value in zip(_FEATURE_SIZES[1:], values, strict=True):
        features = features * size + value
    return struct(
        lit(kind.name).alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
        (well_formed if kind.base else lit(False)).alias("base"),
        features.alias("features"),
    )


def _fit_classifier(
    inputs: np.ndarray, chances: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Logistic regression by Newton steps, held near the weights ``start``.

    A candidate is labelled with its likelier class and weighs by how much likelier that is.
    """
    labels = chances > 0.5
    weights = counts * np.abs(2 * chances - 1)
    penalty = _PRIOR_WEIGHT + weights.sum() / 4
    fitted = start
    for _ in range(20):
        predicted = _sigmoid(inputs @ fitted)
        gradient = (weights * (predicted - labels)) @ inputs + penalty * (
            fitted - start
        )
        curvature = (
            inputs.T * weights * predicted * (1 - predicted)
        ) @ inputs + penalty * np.eye(len(start))
        fitted = fitted - np.linalg.solve(curvature, gradient)
    return fitted


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
