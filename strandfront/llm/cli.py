"""Prepare training corpora. Each command reads Parquet and writes a new output, so commands can be chained."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strandfront.llm import (
    chat,
    decontamination,
    html_text,
    pii,
    quality,
    secrets,
    sharding,
    simhash,
)
from strandfront.llm.columns import repartition_if_small
from strandfront.llm.periodic_runs import find_runs
from strandfront.llm.prefix_trie import build_prefix_trie
from strandfront.llm.warc import WebArchive
from strandfront.storage import publishing


def archive_pages(
    spark: SparkSession, pages: str, output: str, revisit_bytes: int = 1000
) -> None:
    """Write pages (page_id, url, html) to an indexed WARC archive, deduplicating large payloads."""
    WebArchive.write(spark.read.parquet(pages), output, revisit_bytes=revisit_bytes)


def fetch_domain(spark: SparkSession, archive: str, domain: str, output: str) -> None:
    """Fetch the pages of a domain and its subdomains from an archive, reading only the matching records."""
    web_archive = WebArchive(spark, archive)
    _publish_output(
        web_archive.read(web_archive.captures_below(domain)).selectExpr(
            "page_id", "url", "string(payload) AS html"
        ),
        output,
    )


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Replace each page's html column with its main article text."""
    _publish_output(
        html_text.extract_main_text(_read_input(spark, pages)).drop("html"), output
    )


def filter_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Drop documents that are short, repetitive, or rejected by a model trained on labels (doc_id, quality)."""
    df = _read_input(spark, documents)
    _publish_output(
        quality.filter_quality(
            df, quality.fit_quality_model(df, spark.read.parquet(labels))
        ),
        output,
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    radius: int = 2,
    shingle_words: int = 3,
) -> None:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    _publish_output(
        simhash.drop_near_duplicates(
            _read_input(spark, documents), radius, shingle_words
        ),
        output,
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str, window: int = 10
) -> None:
    """Remove the passages that documents share with a benchmark (item_id, text)."""
    _publish_output(
        decontamination.remove_leaks(
            _read_input(spark, documents), spark.read.parquet(benchmark), window
        ),
        output,
    )


def redact_pii(spark: SparkSession, documents: str, output: str) -> None:
    """Replace personally identifiable information (PII) with its entity type."""
    df = _read_input(spark, documents)
    _publish_output(pii.redact_pii(df, pii.fit_pii_model(df)), output)


def redact_secrets(spark: SparkSession, documents: str, output: str) -> None:
    """Redact passwords, access keys and other random-looking strings."""
    df = _read_input(spark, documents)
    _publish_output(
        secrets.redact_secrets(
            df, secrets.fit_secret_model(secrets.generate_labelled_samples(df))
        ),
        output,
    )


def format_chats(spark: SparkSession, log: str, output: str) -> None:
    """Render a log (conv_id, turn, role, text) turn by turn, skipping conversations that are a prefix of another."""
    _publish_output(chat.format_chats(spark.read.parquet(log)), output)


def chat_trie(spark: SparkSession, log: str, output: str) -> None:
    """Write a log as prefix trie nodes and conversation endings, storing each shared turn once."""
    log_df = spark.read.parquet(log)
    with publishing(spark, output) as staging_dir:
        trie = build_prefix_trie(log_df)
        trie.with_turns(log_df).write.parquet(f"{staging_dir}/nodes")
        trie.endings.write.parquet(f"{staging_dir}/endings")


def collapse_runs(
    spark: SparkSession, documents: str, output: str, repeats: int = 4, words: int = 6
) -> None:
    """Collapse each consecutively repeated passage to one occurrence. Texts without such runs are unchanged."""
    runs_df = find_runs(_read_input(spark, documents), repeats, words)
    _publish_output(
        runs_df.withColumn("text", expr("IF(size(runs) > 0, collapsed, text)")).drop(
            "collapsed"
        ),
        output,
    )


def encode(spark: SparkSession, documents: str, tokenizer: str, output: str) -> None:
    """Add token ids for each text. The tokenizer file is looked up in TOKENIZER_DIR."""
    from strandfront.llm import bpe
    from strandfront.llm.vocabulary import Vocabulary

    _publish_output(
        bpe.encode(_read_input(spark, documents), Vocabulary.load(tokenizer)), output
    )


def encode_bytes(spark: SparkSession, documents: str, ranks: str, output: str) -> None:
    """Add token ids for each text using a .tiktoken file, which is looked up in TOKENIZER_DIR."""
    from strandfront.llm import byte_bpe

    _publish_output(
        byte_bpe.encode(_read_input(spark, documents), byte_bpe.RankFile.load(ranks)),
        output,
    )


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    shards: int = 40,
    by: str = "source",
    seed: int = 0,
) -> None:
    """Shuffle documents into shards with equal row counts, stratified by one column."""
    sharding.write_shards(
        spark.read.parquet(documents), output, shards, [by], seed=seed
    )


COMMANDS = (
    archive_pages,
    fetch_domain,
    extract_text,
    filter_quality,
    deduplicate,
    decontaminate,
    redact_pii,
    redact_secrets,
    format_chats,
    chat_trie,
    collapse_runs,
    encode,
    encode_bytes,
    shard,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Its required parameters become positional arguments, and those with defaults become options."""
    parser = argparse.ArgumentParser(prog="strandfront.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            else:
                option = "--" + name.replace("_", "-")
                subparser.add_argument(
                    option,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="%(default)s",
                )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    job(
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(parser.prog).getOrCreate(),
        **options,
    )


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(path))


def _publish_output(df: DataFrame, output: str) -> None:
    with publishing(df.sparkSession, output) as staging_dir:
        df.write.parquet(staging_dir)
