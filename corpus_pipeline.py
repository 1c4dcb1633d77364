"""Training data pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the tables directory. All stages except the
last preserve their input columns, regardless of column names. Every stage processes the full text without
truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from strandfront.llm.columns import repartition_if_small
from strandfront.llm.decontamination import remove_leaks
from strandfront.llm.pii import fit_pii_model, redact_pii
from strandfront.llm.quality import filter_quality, fit_quality_model
from strandfront.llm.queries import read_table, with_tokens
from strandfront.llm.secrets import (
    fit_secret_model,
    generate_labelled_samples,
    redact_secrets,
)
from strandfront.llm.simhash import drop_near_duplicates
from strandfront.plans.lineage import store


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or dissimilar to the trusted documents.

    Duplicate rows are either all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return filter_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Null and empty texts form one group, null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(repartition_if_small(docs), radius=2, shingle_words=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the text, and drop documents that contain nothing else.

    Null texts, empty texts and duplicate rows are preserved.
    """
    return _refresh_n_chars(
        remove_leaks(repartition_if_small(docs), read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets, then PII, with their type labels. All rows are kept, and null text stays null."""
    secret_model = fit_secret_model(generate_labelled_samples(docs))
    docs = repartition_if_small(docs)
    return _refresh_n_chars(
        redact_pii(redact_secrets(docs, secret_model), fit_pii_model(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, overwriting any existing columns. Null text produces no tokens."""
    return with_tokens(repartition_if_small(docs))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
