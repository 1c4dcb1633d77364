"""Quality rules: counts of repetition, and a likelihood ratio of hashed n-grams with a fitted threshold.

Two multinomials over hashed unigrams and bigrams describe the trusted documents and the whole corpus. A
document's score is the mean log ratio of the two over its n-grams (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Everything that touches documents is SQL. Texts are shuffled
only for fitting, and only if the hashes of those with copies are too many to broadcast.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strandfront.arguments import require_positive
from strandfront.llm.columns import (
    split_on_whitespace,
    let,
    lookup_table,
    text_or_empty,
    total,
    with_struct_fields,
)
from strandfront.plans.groups import join_group_summary
from strandfront.plans.lineage import store

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "score",
)

# A token is a run of ASCII punctuation, or of anything else that is no white space or control character.
_TOKEN_PATTERN = r"[a-z\x80-\x{10FFFF}A-Z0-9]+|\p{Punct}+"
# Weights are whole thousandths of a nat, so sums do not depend on rounding.
_LOG_RATIO_SCALE = 1000
# Thresholds are whole hundredths of a nat.
_STEPS_PER_NAT = 100
_DEFAULT_THRESHOLD = -0.3
# An example this many steps from the threshold counts as a quarter of an error.
_MARGIN_STEPS = 5


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of trusted to raw chances for each hash bucket, and the least mean ratio that is kept."""

    weights: tuple[int, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """The mean ratio, in nats, over all n-grams of a text; 0 if it has none."""
        table = lookup_table(self.weights)

        def mean_ratio(tokens: Column) -> Column:
            def ratio(token: Column, at: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    token, get(tokens, at - 1), len(self.weights)
                )
                return table[unigram] + table[bigram]

            return (
                total(transform(tokens, ratio))
                / (2 * _LOG_RATIO_SCALE)
                / greatest(size(tokens), lit(1))
            )

        return let(_tokenize(text), mean_ratio)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 50_000,
    buckets: int = 2048,
    text: str = "text",
) -> QualityModel:
    """Count the n-grams of all ``documents``, and of the trusted ones among them, and choose the threshold.

    ``labels`` has ``doc_id`` and ``quality``, 1 for trusted and 0 for poor. At most ``sample_size`` of its rows
    are used, chosen by a hash of the id. Three quarters of the trusted ones form the target; the rest and the
    poor ones choose the threshold that misjudges the fewest, the lowest on ties. Labels with a null are ignored,
    and an id with both labels is poor. Without trusted documents every score is 0, and the model rejects nothing.

    A text must not look poor merely for being copied often, so each of its n copies counts as one n-th.
    More ``buckets`` tell finer differences, but let a large group of near copies lower its own score.
    """
    require_positive(sample_size=sample_size, buckets=buckets)
    sample = (
        labels.select("doc_id", "quality")
        .dropna()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(sample_size)
    )
    verdicts = sample.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    verdicts = store(
        verdicts.withColumn(
            "target", col("good") & (pmod(F.hash("doc_id"), lit(4)) > 0)
        )
    )
    texts = documents.select("doc_id", text_or_empty(text).alias("text"))

    raw, target = _count_ngrams(
        _with_duplicate_weights(texts).join(broadcast(verdicts), "doc_id", "left"),
        buckets,
    )
    model = QualityModel(_log_ratios(raw, target), _DEFAULT_THRESHOLD)
    if not target.any():
        return model
    held_out = texts.join(broadcast(verdicts.filter("NOT target")), "doc_id")
    judged = struct(_passes_base_rules(col("text")), model.score(col("text")))
    scored = with_struct_fields(held_out, judged, ["sound", "score"])
    steps = scored.filter("sound").groupBy(floor(col("score") * _STEPS_PER_NAT))
    histogram = steps.agg(count_if("good"), count_if(~col("good"))).collect()
    return replace(
        model, threshold=_best_threshold(*np.array(histogram, int).reshape(-1, 3).T)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add these columns to every row, in place of any of the same names:

    - ``n_words`` and ``word_chars``: the words between ASCII white space, and their code points;
    - ``n_symbols``: the characters among ``#*$%&|<>``;
    - ``n_dup_lines``: the lines with a word that equal an earlier line;
    - ``n_repeat_words``: the words inside windows of 8 words that occur twice or more;
    - ``base_failed``: there are under 20 words, or over 30% of them are repeated;
    - ``score``, and ``kept``: the base rules hold and the score reaches the threshold.

    A null text counts as empty, and so fails; one of any length is judged whole. Repeated rows stay, and no rows
    give no rows.
    """
    whole = text_or_empty(text)
    lines = F.filter(split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
            model.score(whole).alias("score"),
        )

    def report(found: Column) -> Column:
        failed = _fails_base_rules(found.n_words, found.n_repeat_words)
        return struct(
            found.n_words,
            found.word_chars,
            (
                octet_length(whole)
                - octet_length(regexp_replace(whole, "[#*$%&|<>]+", ""))
            ).cast("long"),
            let(lines, lambda bound: size(bound) - size(array_distinct(bound))).cast(
                "long"
            ),
            found.n_repeat_words,
            failed,
            ~failed & (found.score >= model.threshold),
            found.score,
        )

    return with_struct_fields(
        documents, let(let(split_on_whitespace(whole), counts), report), REPORT_COLUMNS
    )


def filter_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """The rows that ``judge_quality`` would keep, with their columns unchanged."""
    return documents.filter(
        _passes_base_rules(text_or_empty(text))
        & (model.score(text_or_empty(text)) >= model.threshold)
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(token: Column, previous: Column, count: int) -> list[Column]:
    """The buckets of the unigram and of the bigram that end in ``token``."""
    hashes = xxhash64(token), xxhash64(coalesce(previous, lit("")), token)
    return [pmod(value, lit(count)).cast("int") for value in hashes]


def _with_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Add each row's ``weight``, one over the number of rows with its text."""
    hashed = texts.withColumn("hash", xxhash64("text"))
    copied = hashed.groupBy("hash").count().filter("count > 1")
    return join_group_summary(hashed, copied, ["hash"], "left").withColumn(
        "weight", 1 / coalesce("count", lit(1))
    )


def _count_ngrams(texts: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams per bucket in all texts, and in those that are marked ``target``."""
    tokenised = with_struct_fields(
        texts.select("target", "weight", "text"),
        struct(_tokenize(col("text"))),
        ["tokens"],
    )
    tokens = tokenised.select(
        "target", "weight", "tokens", posexplode("tokens").alias("at", "token")
    )
    both = array(*_ngram_buckets(col("token"), get("tokens", col("at") - 1), buckets))
    ngrams = tokens.select("target", "weight", explode(both).alias("bucket"))
    counts = np.zeros((2, buckets))
    for bucket, *found in (
        ngrams.groupBy("bucket")
        .agg(F.sum("weight"), expr("sum(IF(target, weight, 0))"))
        .collect()
    ):
        counts[:, bucket] = found
    # The order in which shares are added must not show in the model.
    return counts[0].round(), counts[1].round(6)


def _log_ratios(raw: np.ndarray, target: np.ndarray) -> tuple[int, ...]:
    raw_chances = (raw + 1) / (raw + 1).sum()
    # The target leans on the corpus, so that an n-gram it merely never met is not held against a document.
    borrowed = 2 * len(raw) + target.sum() / 50
    target_chances = (target + borrowed * raw_chances) / (target.sum() + borrowed)
    return tuple(
        np.rint(np.log(target_chances / raw_chances) * _LOG_RATIO_SCALE)
        .astype(int)
        .tolist()
    )


def _best_threshold(steps: np.ndarray, good: np.ndarray, poor: np.ndarray) -> float:
    """The cut through a histogram of scores with the fewest errors, near misses counting in part."""
    if not (good.any() and poor.any()):
        return _DEFAULT_THRESHOLD
    cuts = np.arange(steps.min(), steps.max() + 1)[:, None]
    rejected = (1 + np.tanh((cuts - steps) / (2 * _MARGIN_STEPS))) / 2
    errors = rejected @ good + (1 - rejected) @ poor
    return int(cuts[errors.astype(np.float32).argmin(), 0]) / _STEPS_PER_NAT


def _passes_base_rules(text: Column) -> Column:
    return let(
        split_on_whitespace(text),
        lambda words: ~_fails_base_rules(size(words), _count_repeated_words(words)),
    )


def _fails_base_rules(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words.cast("long")
    )


def _count_repeated_words(words: Column) -> Column:
    """How many of the words lie in a window that occurs more than once."""

    def doubled(hashes: Column, width: Column) -> Column:
        return transform(
            hashes, lambda value, at: xxhash64(value, get(hashes, at + width))
        )

    def spelled(start: Column) -> Column:
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(window.alias("key"), start.alias("start"))

    def covered(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, at: least(get(starts, at + 1) - start, lit(WINDOW_WORDS)),
            )
        )

    def count(hashes: Column) -> Column:
        alike = _duplicate_key_starts(
            transform(
                hashes, lambda key, at: struct(key.alias("key"), at.alias("start"))
            )
        )
        whole = F.filter(alike, lambda start: start + WINDOW_WORDS <= size(words))
        # Most texts repeat nothing, which a set tells faster than a sort. Words are compared where hashes agree.
        repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            repeats, let(_duplicate_key_starts(transform(whole, spelled)), covered)
        ).otherwise(0)

    widths = lit([1 << level for level in range(WINDOW_WORDS.bit_length() - 1)])
    return let(
        aggregate(widths, transform(words, lambda word: xxhash64(word)), doubled), count
    )


def _duplicate_key_starts(entries: Column) -> Column:
    """In order, the ``start`` of every entry whose ``key`` another has too."""

    def among(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (get(ordered, at - 1).key == entry.key) | (
                get(ordered, at + 1).key == entry.key
            )

        return sort_array(F.filter(ordered, has_twin).start)

    return let(sort_array(entries), among)
