"""Predefined reports for the corpus operators, built from a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Reports return long
outputs as digests, so that two runs can be compared cheaply. The tokenizers have optional dependencies, so they
are imported lazily by the reports that use them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
)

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
from strandfront.llm.columns import repartition_if_small, text_or_empty
from strandfront.llm.periodic_runs import find_runs, most_repeated_run
from strandfront.llm.prefix_trie import build_prefix_trie
from strandfront.llm.spans import listing
from strandfront.llm.warc import WebArchive
from strandfront.plans.lineage import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40
# Storage overhead per document in bytes, excluding its text.
RECORD_OVERHEAD = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret counts by rule, a digest of those spans, and all spans including the model's."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = secrets.fit_secret_model(secrets.generate_labelled_samples(documents))
    rule_spans = F.filter("secrets", lambda span: span.kind != secrets.MODEL_KIND)
    scanned = secrets.find_secrets(repartition_if_small(documents), model)
    return scanned.select(
        "doc_id", *_span_report_columns(secrets.RULE_KINDS, rule_spans, col("secrets"))
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, its quality score, and whether it is kept."""
    documents = _read_document_texts(spark, folder)
    model = quality.fit_quality_model(documents, read_table(spark, folder, "labels"))
    return quality.score_quality(documents, model).drop("text")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look up every URL in the index, and summarize the records that are read back."""
    pages = read_table(spark, folder, "pages")
    archive = WebArchive.write(pages, new_scratch_path(spark, "archive"))
    return archive.read(archive.captures_of(pages)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    from strandfront.llm import bpe
    from strandfront.llm.vocabulary import Vocabulary

    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    return bpe.decode(
        bpe.encode(_read_document_texts(spark, folder), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_tokens(documents: DataFrame) -> DataFrame:
    """Add ``token_ids`` and their count ``n_tokens``, using the same tokenizer as ``token_report``."""
    from strandfront.llm import bpe
    from strandfront.llm.vocabulary import Vocabulary

    encoded = bpe.encode(documents, Vocabulary.load(TOKENIZER_FILE))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark phrases, and which benchmark items they match."""
    return decontamination.find_leaks(
        _read_document_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format the turns of the log's maximal conversations as ChatML, with their offsets and assistant spans."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's well-formed PII counts by kind, a digest of those spans, and all spans including the model's."""
    documents = _read_document_texts(spark, folder)
    scanned = pii.find_pii(documents, pii.fit_pii_model(documents))
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            pii.BASE_KINDS, F.filter("pii", lambda span: span.base), col("pii")
        ),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum ID in its connected component (Hamming distance <= 2)."""
    clusters = simhash.find_near_duplicates(
        _read_document_texts(spark, folder), radius=2, shingle_words=3
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's main article text and its length."""
    pages = repartition_if_small(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return (
        html_text.extract_main_text(pages)
        .drop("html")
        .withColumn("n_chars", length("text").cast("long"))
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's size, checksum and position among 40 shards, balanced by row count and stratified by source.

    The size and checksum cover all UTF-8 bytes of the text. A null or empty text has size 16 and checksum 0.
    """
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (octet_length(text_or_empty("text")).cast("long") + RECORD_OVERHEAD).alias(
            "size"
        ),
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        manifest, SHARDS, keys=["doc_id", "size", "text_crc32"]
    )
    # Shards are balanced by row count, so adding a shard would reassign most rows; ``grown_shard`` is therefore null.
    shard_columns = "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_columns, "source")


def trie_report(log: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report the totals of each node in a log's prefix trie, with a digest of the conversations that end there."""
    trie = build_prefix_trie(log, conversations)
    columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    nodes = trie.nodes.join(trie.ending_digests().hint("merge"), "node", "left")
    return nodes.selectExpr(
        *columns, "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256"
    )


def byte_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte-level token count, with digests of its packed token IDs and decoded bytes."""
    from strandfront.llm import byte_bpe

    tokenizer = byte_bpe.RankFile.load(RANK_FILE)
    return byte_bpe.decode(
        byte_bpe.encode(_read_document_texts(spark, folder), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(byte_bpe.pack_token_ids(), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count and most repeated run, with digests of all runs and the collapsed text."""
    run_lines_expr = "transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), chr(10)))"
    return (
        find_runs(documents.select("doc_id", "text"))
        .withColumn("strongest", most_repeated_run(col("runs")))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length div strongest.period AS exponent_milli",
            f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _span_report_columns(
    kinds: tuple[str, ...], base_spans: Column, all_spans: Column
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(listing(base_spans), 256).alias("base_sha256"),
        listing(all_spans).alias("spans"),
    ]
