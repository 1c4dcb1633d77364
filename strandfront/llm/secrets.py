"""Secret detection using regex rules and two character-level Markov models (random strings vs. identifiers).

Scanning is a single projection of SQL functions, so it needs no shuffle and no Python on the executors.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_insert,
    array_join,
    col,
    concat,
    explode,
    get,
    greatest,
    initcap,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from strandfront.arguments import require_positive
from strandfront.llm.columns import (
    let,
    lookup_table,
    named,
    text_or_empty,
    total,
    with_struct_fields,
)
from strandfront.llm.spans import regex_match_spans, replace_spans

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
# Each rule is (prefix pattern, secret pattern, minimum secret length).
_RULES = {
    "assign": (_SECRET_ASSIGNMENT_PATTERN, "[A-Za-z0-9+/_.=-]+", 6),
    "access": ("", "AKIA[A-Z0-9]+", 20),
    "hex": ("", "[0-9a-f]{24,}", 24),
}
_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"
# Numbers and UUIDs look random, but they are identifiers rather than credentials.
_NON_SECRET_PATTERN = r"^[^A-Za-z]*$|\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+=",
    "/_-",
)
_NUM_ASCII_CODES = 128
# Weights are stored as integer thousandths of a nat, so sums are free of floating-point rounding.
_LOG_RATIO_SCALE = 1000

# Common source code words, used to generate sample identifiers.
_CODE_WORDS = """
    abstract access account action adapter add admin android apache api application array async auth backup
    base block body buffer build button bytes cache callback check class click client column command common
    component config connection content context controller convert copy count create current customer data
    database debug default delete deploy description display document download element enable engine error
    event example exception execute export factory field file filter find first format function get github
    global group handler header helper html http id image impl import index init input instance interface
    item java job json key label layout length level library limit link list listener load local lock log
    main manager map max memory message method model module name network new node number object offset
    option order output package page parse path payment policy pool process product profile project property
    provider proxy public query queue read record release request resource response result retry row schema
    search security select server service session set settings size source src state status stream string
    system table test text thread timeout type update url user util validate value version view width window
    worker write xml zone
""".split()
# Alphabets commonly used to encode keys.
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.digits + "ABCDEF",
)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary text) for every ASCII bigram.

    A string is classified as random if the mean over its bigrams exceeds ``threshold`` nats.
    """

    weights: tuple[int, ...]
    threshold: float

    def score(self, value: Column) -> Column:
        """Return the mean log-likelihood ratio of a string, or 0 if it has fewer than two characters."""
        weight_table = lookup_table(self.weights)
        log_ratio = total(
            transform(_bigram_indices(value), lambda bigram: weight_table[bigram])
        )
        return log_ratio / _LOG_RATIO_SCALE / greatest(length(value) - 1, lit(1))


def fit_secret_model(samples: DataFrame, threshold: float = 0.5) -> SecretModel:
    """Train one Markov model per label on ``samples``, which has a string ``value`` and a boolean ``random``.

    Rows containing a null are ignored. A label without samples gets a model that is uniform over character classes.
    """
    transitions = samples.select(
        "random", explode(_bigram_indices(col("value"))).alias("transition")
    )
    counts = np.zeros((2, _NUM_ASCII_CODES * _NUM_ASCII_CODES))
    for is_random, transition, count in (
        transitions.dropna().groupBy("random", "transition").count().collect()
    ):
        counts[int(is_random), transition] = count
    p_ordinary, p_random = (
        _transition_probabilities(table.reshape(_NUM_ASCII_CODES, _NUM_ASCII_CODES))
        for table in counts
    )
    return SecretModel(
        tuple(
            np.rint(np.log(p_random / p_ordinary) * _LOG_RATIO_SCALE)
            .astype(int)
            .ravel()
            .tolist()
        ),
        threshold,
    )


def generate_labelled_samples(
    documents: DataFrame, sample_size: int = 20_000, seed: int = 0, text: str = "text"
) -> DataFrame:
    """Generate synthetic training samples for ``fit_secret_model`` when no labelled data is available.

    Produces ``sample_size`` random keys and ``sample_size`` identifiers built from common source code words. Up to
    ``sample_size`` more are built from consecutive words in ``documents``, so the corpus languages score as ordinary.
    """
    require_positive(sample_size=sample_size)
    draws = documents.sparkSession.range(sample_size).select(
        xxhash64("id", lit(seed)).alias("draw")
    )
    vocabulary = split(lit(" ".join(_CODE_WORDS)), " ")
    code_words = draws.withColumn(
        "words", transform(sequence(lit(1), lit(4)), lambda i: _pick(vocabulary, i))
    )

    texts = documents.select(
        text_or_empty(text).alias("text"),
        xxhash64(text_or_empty(text), lit(seed)).alias("draw"),
    )
    excerpt = substring("text", pmod("draw", length("text") + 1).cast("int"), 80)
    words = F.slice(regexp_extract_all(excerpt, lit("[a-z]{3,}"), 0), 1, 4)
    corpus_words = (
        texts.select("draw", words.alias("words"))
        .orderBy("draw")
        .limit(sample_size)
        .distinct()
    )

    negatives = code_words.unionByName(corpus_words).select(
        _random_identifier().alias("value"), lit(False).alias("random")
    )
    return negatives.unionByName(
        draws.select(_random_key().alias("value"), lit(True).alias("random"))
    )


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Return the secrets in a text as spans with ``kind`` and ``value_start``, ordered by start and then by kind.

    An ``assign`` span covers both name and value, as in ``password = "..."``, with the value at ``value_start``;
    other kinds cover only the value. The model adds random-looking sequences of 20 or more key characters that
    no rule has matched.
    """

    def label_spans(matches: Column, kind: str, prefix: str = "") -> Column:
        rank = (*RULE_KINDS, MODEL_KIND).index(kind)
        return transform(
            matches,
            lambda match: struct(
                match.start.alias("start"),
                lit(rank).alias("rank"),
                match.end.alias("end"),
                lit(kind).alias("kind"),
                (
                    match.start + length(regexp_extract(match.value, f"^{prefix}", 0))
                ).alias("value_start"),
            ),
        )

    def match_rule(kind: str) -> Column:
        prefix, secret_pattern, min_length = _RULES[kind]
        spans = label_spans(
            regex_match_spans(text, prefix + secret_pattern), kind, prefix
        )
        return F.filter(spans, lambda span: span.end - span.value_start >= min_length)

    def looks_random(match: Column) -> Column:
        return (model.score(match.value) > model.threshold) & ~match.value.rlike(
            _NON_SECRET_PATTERN
        )

    def with_model_spans(rule_spans: Column) -> Column:
        # A candidate covered by a rule equals that rule's value span, so a set difference removes it.
        value_spans = transform(
            rule_spans,
            lambda span: struct(
                span.value_start.alias("start"),
                span.end.alias("end"),
                lit("").alias("value"),
            ),
        )
        model_spans = label_spans(
            F.filter(regex_match_spans(text, _CANDIDATE_PATTERN), looks_random),
            MODEL_KIND,
        )
        sorted_spans = sort_array(
            concat(
                rule_spans,
                array_except(model_spans, label_spans(value_spans, MODEL_KIND)),
            )
        )
        return transform(sorted_spans, lambda span: span.dropFields("rank"))

    return let(concat(*map(match_rule, RULE_KINDS)), with_model_spans)


def find_secrets(
    documents: DataFrame, model: SecretModel, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column holding each row's ``secret_spans``, replacing any existing column of that name.

    Null or empty text has no secrets, and long text is never truncated. Rows are scanned independently, so
    duplicate rows are preserved and empty input gives empty output.
    """
    return with_struct_fields(
        documents, struct(secret_spans(text_or_empty(text), model)), ["secrets"]
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, text: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret value with ``mask``. Null text stays null, and other columns are unchanged."""
    value_spans = transform(
        secret_spans(text_or_empty(text), model),
        lambda span: span.withField("start", span.value_start),
    )
    return documents.withColumn(
        text, replace_spans(named(text), value_spans, lambda span: lit(mask))
    )


def _bigram_indices(value: Column) -> Column:
    """Return the index of each character bigram. All non-ASCII characters map to the same code."""
    codes = transform(
        split(value, ""),
        lambda character: least(F.ascii(character), lit(_NUM_ASCII_CODES - 1)),
    )
    return let(
        codes,
        lambda c: array_compact(
            transform(c, lambda code, i: get(c, i - 1) * _NUM_ASCII_CODES + code)
        ),
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate character transition probabilities, smoothed by backing off to character-class transitions."""
    class_ids = np.full(_NUM_ASCII_CODES, len(_CHARACTER_CLASSES))
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        class_ids[list(characters.encode())] = class_id
    one_hot = np.eye(class_ids.max() + 1)[class_ids]
    class_counts = one_hot.T @ counts @ one_hot
    class_counts += 1 + class_counts.sum(axis=1, keepdims=True) / 500
    backoff_probs = (
        one_hot
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / one_hot.sum(axis=0))
        @ one_hot.T
    )
    row_totals = counts.sum(axis=1, keepdims=True)
    backoff_weight = 20 + row_totals / 5
    return (counts + backoff_weight * backoff_probs) / (row_totals + backoff_weight)


def _random_int(upper_bound: Column | int, salt: Column | str) -> Column:
    """Return a uniform integer derived from the row's ``draw``; each ``salt`` gives an independent value."""
    return pmod(xxhash64("draw", lit(salt)), lit(upper_bound)).cast("int")


def _pick(choices: Column, salt: Column | str) -> Column:
    return let(choices, lambda items: items[_random_int(size(items), salt)])


def _random_identifier() -> Column:
    """Join the row's ``words`` using a randomly chosen naming convention, occasionally inserting a number."""
    number = when(
        _random_int(3, "numbered") == 0,
        _pick(array(_random_int(100, "small"), _random_int(10**8, "large")), "size"),
    )
    words = array_compact(
        array_insert("words", _random_int(4, "place") + 2, number.cast("string"))
    )
    join_words = partial(array_join, words)
    capitalised = transform(words, lambda word: initcap(word))
    camel_case = transform(
        words, lambda word, i: when(i > 0, initcap(word)).otherwise(word)
    )
    styles = [
        array_join(camel_case, ""),
        array_join(capitalised, ""),
        array_join(capitalised, "-"),
    ]
    return _pick(
        array(*styles, upper(join_words("_")), *map(join_words, ("", "_", "-", "/"))),
        "style",
    )


def _random_key() -> Column:
    alphabet = split(_pick(lit(list(_KEY_ALPHABETS)), "alphabet"), "")
    positions = sequence(lit(1), lit(32))
    return let(
        alphabet,
        lambda chars: array_join(transform(positions, lambda i: _pick(chars, i)), ""),
    )
