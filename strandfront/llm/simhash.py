"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are bucketed by their bits under each of several masks. For any ``radius`` bit positions, at least
one mask excludes them all, so no near-duplicate pair is missed (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016). Identical fingerprints are deduplicated before the search. Oversized buckets are split
with additional masks over the bits in which their members can still differ, which keeps the search exact.
"""

import random
import string
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    replace,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from strandfront.arguments import require_positive
from strandfront.llm.columns import (
    split_on_whitespace,
    named,
    text_or_empty,
    with_struct_fields,
)
from strandfront.llm.components import (
    LINK_SCHEMA,
    connected_components,
    compute_star_edges,
)
from strandfront.plans.limits import ConfigLimit
from strandfront.plans.lineage import (
    with_join_hint,
    broadcast_if_small,
    checkpoint,
    store,
)

# Maximum number of fingerprints per bucket that a task compares pairwise. Larger buckets are split.
BUCKET_ROWS = ConfigLimit("spark.strandfront.bucketRows", 512)

_BITS = 64
_MAX_RADIUS = 6


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Return one row per distinct ``doc_id`` and text, with ``fingerprint``, ``text_hash`` and ``n_rows``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words if there are fewer. A bit is set if it is set in the XXH64 (seed 42)
    of more than half the shingles. Text that is null or has no words gets fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    lowercased = reduce(_lowercase_letter, string.ascii_uppercase, text_or_empty(text))
    hash_and_words = struct(xxhash64(named(text)), split_on_whitespace(lowercased))
    tokenized = with_struct_fields(
        documents.select("doc_id", named(text)), hash_and_words, ["text_hash", "words"]
    )
    last_start = greatest(size("words") - shingle_words, lit(0))
    starts = tokenized.select(
        "doc_id",
        "text_hash",
        "words",
        explode(sequence(lit(0), last_start)).alias("start"),
    )
    shingle = concat_ws(
        " ", *(get("words", col("start") + offset) for offset in range(shingle_words))
    )
    hashes = starts.withColumn(
        "hash", when(size("words") > 0, xxhash64(shingle)).otherwise(0)
    )

    # Each sum packs the counters for two bits, one in each 32-bit half of a long.
    sum_exprs = ", ".join(
        f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1})" for bit in range(32)
    )
    bit_counts = hashes.groupBy("doc_id", "text_hash").agg(
        expr(f"array({sum_exprs}) AS votes"),
        expr("count(*) div 2 AS half"),
        expr("count_if(start = 0) AS n_rows"),
    )
    low_count = f"pair & {(1 << 32) - 1}"
    high_count = "shiftright(pair, 32)"
    majority_bits = f"shiftleft(bigint({low_count} > half) | shiftleft(bigint({high_count} > half), 32), bit)"
    fingerprint = f"reduce(transform(votes, (pair, bit) -> {majority_bits}), 0L, (so_far, bits) -> so_far | bits)"
    return bit_counts.selectExpr(
        "doc_id", f"{fingerprint} AS fingerprint", "text_hash", "n_rows"
    )


def find_near_duplicates(
    documents: DataFrame, radius: int = 2, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints (see ``compute_fingerprints``) are within Hamming distance
    ``radius``, including texts without words. Duplicate rows are preserved. Null ids sort last. Text is never
    truncated, other columns are ignored regardless of name, and empty input gives empty output.
    """
    components = _fingerprint_components(documents, radius, shingle_words, text)
    exploded = components.withColumn("copy", explode(sequence(lit(1), "n_rows")))
    return exploded.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, radius: int = 2, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Keep only the row with the smallest id, with all its columns, in each ``find_near_duplicates`` component.

    Ties on id are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    key_col = f"identity_{uuid.uuid4().hex}"
    components = _fingerprint_components(documents, radius, shingle_words, text)
    assignments = components.select(
        _document_key(col("text_hash")).alias(key_col), "first", "n_rows"
    )
    duplicates = store(assignments.filter(f"{key_col} != first OR n_rows > 1"))
    keyed = documents.withColumn(key_col, _document_key(xxhash64(named(text))))
    deduped = keyed.join(
        with_join_hint(duplicates.select(key_col), duplicates.count()),
        key_col,
        "left_anti",
    )
    repeated_keys = duplicates.filter(f"{key_col} = first").select(key_col)
    if count := repeated_keys.count():
        deduped = deduped.unionByName(
            keyed.join(
                with_join_hint(repeated_keys, count), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that form the same components as all pairs within ``radius``.

    ``fingerprints`` must be unique on ``fingerprint``. Each bucket yields fewer edges than it has members.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must lie between 0 and {_MAX_RADIUS}, not {radius}")
    # Below this size, a bucket may have so few free bits that some mask would fail to split it.
    max_bucket_size = max(BUCKET_ROWS(fingerprints.sparkSession), 1 << radius)
    masks = lit(covering_masks(0, radius)).cast("array<long>")
    edge_dfs = []
    while True:
        entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
        entries = entries.withColumn("bucket", expr("fingerprint & mask"))
        bucket_sizes = checkpoint(
            entries.groupBy("mask", "bucket").count().filter("count > 1")
        )
        num_buckets, num_oversized = bucket_sizes.agg(
            F.count("*"), count_if(col("count") > max_bucket_size)
        ).first()
        candidates = entries.join(
            with_join_hint(bucket_sizes, num_buckets), ["mask", "bucket"]
        )
        buckets = candidates.filter(col("count") <= max_bucket_size).groupBy(
            "mask", "bucket"
        )
        edge_dfs.append(
            _bucket_edges(
                buckets.agg(collect_list("fingerprint").alias("members")), radius
            )
        )
        if not num_oversized:
            return reduce(DataFrame.unionByName, edge_dfs)
        fingerprints = checkpoint(
            candidates.filter(col("count") > max_bucket_size).select(
                "fingerprint", "mask"
            )
        )
        masks = _refine_masks(col("mask"), radius)


def covering_masks(fixed_bits: int, radius: int) -> list[int]:
    """Return signed masks containing ``fixed_bits``, such that some mask excludes any given ``radius`` other bits.

    Each free position is assigned a nonzero vector of ``radius + 1`` bits. Each such vector defines a mask of the
    positions whose dot product with it is odd. Any ``radius`` vectors have a nonzero vector orthogonal to them all.
    """
    free_bits = [bit for bit in range(_BITS) if not fixed_bits >> bit & 1]
    random.Random(fixed_bits).shuffle(free_bits)
    # Unit vectors come first, so that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    added_bits = (
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return sorted(
        {fixed_bits | bits - (bits >> _BITS - 1 << _BITS) for bits in added_bits}
    )


def _lowercase_letter(text: Column, letter: str) -> Column:
    # ``replace`` operates on bytes, so 26 calls are several times faster than a single ``translate``.
    return replace(text, lit(letter), lit(letter.lower()))


def _document_key(text_hash: Column) -> Column:
    """Build a key that identifies a document and sorts by id (nulls last), then by text hash."""
    return struct(
        col("doc_id").isNull().alias("no_id"), "doc_id", text_hash.alias("text_hash")
    )


def _fingerprint_components(
    documents: DataFrame, radius: int, shingle_words: int, text: str
) -> DataFrame:
    """Return the ``compute_fingerprints`` rows with ``first``, the smallest document key in each row's component."""
    fingerprints = store(compute_fingerprints(documents, shingle_words, text))
    doc_key = _document_key(col("text_hash"))
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), F.count("*").alias("copies")
        )
    )
    parents = connected_components(
        near_duplicate_edges(distinct.select("fingerprint"), radius)
    )
    members = parents.toDF("fingerprint", "root").union(
        parents.selectExpr("parent", "parent AS root").distinct()
    )

    # Filter out singleton components early; most documents are their own representative.
    joined = distinct.join(broadcast_if_small(members), "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = checkpoint(
        joined.selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    representatives = duplicates.groupBy("root").agg(F.min("first").alias("first"))
    labels = (
        duplicates.drop("first")
        .join(broadcast_if_small(representatives), "root")
        .drop("root")
    )
    return fingerprints.join(
        broadcast_if_small(labels), "fingerprint", "left"
    ).withColumn("first", coalesce("first", doc_key))


def _refine_masks(mask: Column, radius: int) -> Column:
    @arrow_udf("array<long>")
    def refine(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            covering_masks(fixed_bits, radius)
            for fixed_bits in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    return refine(mask)


def _bucket_edges(buckets: DataFrame, radius: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            members = batch["members"].flatten().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            indices = np.arange(len(members))
            pairs = np.empty((2, 0), np.int64)
            for offset in range(1, sizes.max(initial=0)):
                indices = indices[indices + offset < bucket_ends[indices]]
                matches = indices[
                    np.bitwise_count(
                        (members[indices] ^ members[indices + offset]).view(np.uint64)
                    )
                    <= radius
                ]
                pairs = np.hstack(
                    [pairs, [members[matches], members[matches + offset]]]
                )
                if pairs.shape[1] > 2 * len(members):
                    pairs = np.array(compute_star_edges(*pairs).columns)
            yield compute_star_edges(*pairs)

    return buckets.select("members").mapInArrow(find_edges, LINK_SCHEMA)
