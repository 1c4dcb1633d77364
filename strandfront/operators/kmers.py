"""K-mer operators for sequence files, read as rows of ``file_name``, ``byte_offset`` and ``line``.

A file's sequence is its non-header lines, filtered to the letters A, C, G and T and upper-cased.
K-mers span line breaks and dropped characters, and a k-mer's offset is the number of bases before it.

No task loads a whole file. The sequence is split into overlapping, fixed-length *pages*. An index
consists of *segments*, each holding the ``offsets`` of one k-mer within one page, so its row size is bounded too.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length, xxhash64

from strandfront.arguments import require_positive
from strandfront.functions.text import extract_bases, is_header, upper_bases
from strandfront.plans.arrays import OutputSchema
from strandfront.plans.groups import join_group_summary
from strandfront.plans.limits import BLOCK_SPAN, settings
from strandfront.plans.lineage import checkpoint, store
from strandfront.plans.ordering import (
    window_across_blocks,
    lag_value,
    with_window_columns_by_position,
    sum_before,
)
from strandfront.plans.sieve import prefilter_by_keys, bloom_join
from strandfront.plans.tasks import spread

FILE = ("file_name",)

_BASES_AT_ONCE = 1 << 17
# 2^14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14
_PREFIXES = ("seed", "anchor", "stem", "head")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Extract the ``bases`` of every non-header line, preserving case."""
    return (
        lines.filter(f"NOT {is_header('line')}")
        .withColumn("bases", expr(extract_bases("line")))
        .drop("line")
    )


def sequence_pages(lines: DataFrame, k: int, legacy_carry: bool = False) -> DataFrame:
    """Split each file's sequence into pages that overlap enough for k-mers of length ``k``.

    With ``legacy_carry`` the last ``k - 1`` characters of each line are repeated at the start of the next.
    Older indexes were built that way, so this option is required to reproduce their offsets.
    """
    if legacy_carry:
        sequence_lines = lines.filter(f"NOT {is_header('line')}")
        lagged_df = with_window_columns_by_position(
            sequence_lines, FILE, "byte_offset", tail=lag_value(f"right(line, {k - 1})")
        )
        return paginate(
            lagged_df.withColumn(
                "bases", expr(extract_bases("concat_ws('', tail, line)"))
            ),
            FILE,
            k,
        )
    return paginate(clean_lines(lines), FILE, k)


def paginate(
    fragments: DataFrame, keys: Sequence[str], k: int, page_size: int | None = None
) -> DataFrame:
    """Concatenate each sequence's ASCII ``bases`` in ``byte_offset`` order and split the result into pages.

    Each ``page`` stores its bases from ``start`` onward as upper-case bytes in ``text``. It overlaps the next
    page by ``k - 1`` bases, so that every k-mer starts in exactly one page.
    """
    require_positive(k=k)
    block_span = BLOCK_SPAN(fragments.sparkSession)
    size = page_size or max(block_span // 16, 2)
    block_keys = [*keys, "block"]
    bucketed_df = fragments.selectExpr(
        *keys, f"byte_offset div {block_span} AS block", "byte_offset", "bases"
    )
    block_lengths = (
        bucketed_df.groupBy(*block_keys)
        .agg(expr("sum(octet_length(bases)) AS length"))
        .filter("length > 0")
    )
    block_starts = window_across_blocks(
        block_lengths, keys, "block", first=sum_before("length")
    )
    block_text_expr = upper_bases(_ordered_concat("byte_offset", "bases"))
    page_range_expr = f"sequence(greatest(first - {k - 1}, 0) div {size}, (first + length - 1) div {size})"
    page_slices = (
        spread(bucketed_df, *block_keys)
        .groupBy(*block_keys)
        .agg(expr(f"binary({block_text_expr}) AS text"))
        .join(block_starts, block_keys)
        .selectExpr("*", f"explode({page_range_expr}) AS page")
        .selectExpr("*", f"greatest(first, page * {size}) AS at")
        .selectExpr(
            *keys,
            "page",
            "at",
            f"substr(text, at - first + 1, (page + 1) * {size} + {k - 1} - at) AS cut",
        )
    )
    return (
        spread(page_slices, *keys, "page")
        .groupBy(*keys, "page")
        .agg(
            expr(f"page * {size} AS start"),
            expr(f"binary({_ordered_concat('at', 'string(cut)')}) AS text"),
        )
    )


def occurrences(pages: DataFrame, k: int) -> DataFrame:
    """Explode pages into one row per ``kmer`` and ``base_offset``."""
    return (
        pages.filter(f"length(text) >= {k}")
        .selectExpr("*", f"explode(sequence(0, length(text) - {k})) AS at")
        .selectExpr(
            "*",
            f"string(substr(text, at + 1, {k})) AS kmer",
            "start + at AS base_offset",
        )
        .drop("start", "text", "at")
    )


def index_segments(pages: DataFrame, k: int) -> DataFrame:
    """Return the ``offsets`` of each ``kmer`` within each page, in ascending order.

    Grouping within the page, before any rows are materialized, is several times faster than exploding the
    occurrences and collecting them again.
    """
    output = OutputSchema(
        pages, pages.drop("start", "text").columns, "kmer string, offsets array<long>"
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(pc.binary_length(batch["text"])) // _BASES_AT_ONCE
            for start, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                chunk = batch.slice(start, count)
                row_indices, kmers, offsets = _group_by_kmer(
                    chunk["text"].to_pylist(), chunk["start"].to_numpy(), k
                )
                passthrough_columns = (
                    chunk.select(output.kept).take(row_indices).columns
                )
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_columns, kmers, offsets], schema=output.arrow
                )

    return pages.filter(f"length(text) >= {k}").mapInArrow(index_batches, output.schema)


def index_pages(lines: DataFrame, k: int, page_width: int) -> DataFrame:
    """Return ``offsets`` per k-mer, file and ``page_no`` of ``page_width`` bases, with the file-level ``freq``."""
    require_positive(page_width=page_width)
    posting_keys = ["kmer", "file_name"]
    segments = index_segments(paginate(clean_lines(lines), FILE, k, page_width), k)
    pages = store(
        segments.selectExpr(
            *posting_keys, "page AS page_no", "size(offsets) AS n_offsets", "offsets"
        )
    )
    return join_group_summary(
        pages,
        pages.groupBy(*posting_keys).agg(expr("sum(n_offsets) AS freq")),
        posting_keys,
    )


def build_posting_lists(segments: DataFrame) -> DataFrame:
    """Merge segments into one row per posting list, with all its ``offsets`` and their count ``freq``.

    Each list must fit in a single row. If it might not, keep or write the segments instead.
    """
    merged_offsets_expr = (
        "flatten(sort_array(collect_list(struct(page, offsets))).offsets) AS offsets"
    )
    return segments.groupBy(
        "kmer", *segments.drop("kmer", "page", "offsets").columns
    ).agg(expr("sum(size(offsets)) AS freq"), expr(merged_offsets_expr))


def map_entries(segments: DataFrame) -> DataFrame:
    """Return one ``entry`` (``file->o1,o2``) per k-mer and file, with the k-mer's ``total_freq`` and ``n_files``."""
    totals = segments.groupBy("kmer").agg(
        expr("sum(size(offsets)) AS total_freq"),
        expr("count(DISTINCT file_name) AS n_files"),
    )
    entry_expr = "concat(file_name, '->', array_join(offsets, ',')) AS entry"
    posting_lists = join_group_summary(build_posting_lists(segments), totals, ["kmer"])
    return posting_lists.selectExpr(
        "kmer", "file_name", "total_freq", "n_files", entry_expr
    )


def record_segments(lines: DataFrame, k: int) -> DataFrame:
    """Like ``index_segments``, but treat each record of a file as a separate sequence.

    ``record_no`` is the running count of headers, and ``record_name`` is the first word of the latest header.
    """
    header_condition = is_header("line")
    record_keys = ["file_name", "record_no"]
    numbered_df = with_window_columns_by_position(
        lines, FILE, "byte_offset", headers=sum_before(f"int({header_condition})")
    )
    numbered_df = checkpoint(
        numbered_df.selectExpr(
            *lines.columns, f"headers + int({header_condition}) AS record_no"
        )
    )
    record_names = numbered_df.filter(header_condition).selectExpr(
        *record_keys, r"regexp_extract(line, r'\A>([^ \t]*)', 1) AS record_name"
    )
    return index_segments(
        join_group_summary(
            paginate(clean_lines(numbered_df), record_keys, k),
            record_names,
            record_keys,
            "left",
        ),
        k,
    )


def kmer_frequency(pages: DataFrame, k: int) -> DataFrame:
    """Return each k-mer's ``freq`` across all files and the number of files that contain it, ``n_files``."""
    per_file = occurrences(pages, k).groupBy("kmer", "file_name").count()
    return per_file.groupBy("kmer").agg(
        expr("sum(count) AS freq"), expr("count(*) AS n_files")
    )


def kmer_gaps(pages: DataFrame, k: int) -> DataFrame:
    """Return every k-mer occurrence with its ``occurrence_no`` in the file and the ``gap`` to the previous one."""
    segments = index_segments(checkpoint(pages), k)
    segment_keys = ["file_name", "kmer", "page"]
    summaries = segments.selectExpr(
        *segment_keys, "size(offsets) AS n", "element_at(offsets, -1) AS end"
    )
    running_stats = window_across_blocks(
        summaries,
        ["file_name", "kmer"],
        "page",
        earlier=sum_before("n"),
        last=lag_value("end"),
    )
    joined_df = segments.join(running_stats, segment_keys)
    return joined_df.selectExpr(
        "*", "posexplode(offsets) AS (at, base_offset)"
    ).selectExpr(
        "file_name",
        "base_offset",
        "kmer",
        "earlier + at + 1 AS occurrence_no",
        "base_offset - coalesce(get(offsets, at - 1), last) AS gap",
    )


def estimate_distinct_kmers(pages: DataFrame, k: int) -> DataFrame:
    """Return ``n_kmers`` per file, with the approximate counts ``distinct_in_file`` and ``distinct_overall``."""
    agg_exprs = (
        "count(*) AS n_kmers",
        f"hll_sketch_agg(kmer, {_SKETCH_PRECISION}) AS sketch",
    )
    # By default, a task with more than 128 files falls back to sort-based aggregation and sorts all their k-mers.
    with settings(
        pages.sparkSession,
        {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 8192},
    ):
        sketches = checkpoint(
            occurrences(pages, k).groupBy("file_name").agg(*map(expr, agg_exprs))
        )
    overall_estimate = sketches.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch))"
    ).scalar()
    per_file = sketches.selectExpr(
        "file_name", "n_kmers", "hll_sketch_estimate(sketch) AS distinct_in_file"
    )
    return per_file.withColumn("distinct_overall", overall_estimate)


def locate_reads(lines: DataFrame, reads: DataFrame, min_length: int = 21) -> DataFrame:
    """Find exact, full-length matches in the sequence files for each read of at least ``min_length`` unambiguous bases.

    Returns ``n_hits``, ``n_files``, ``first_file`` and ``first_offset`` per ``line_id``. Candidate positions are
    filtered within their page by hashes of progressively longer read prefixes: the *seed* (``min_length`` bases), the
    *anchor* and *stem* (the largest power-of-two and integer multiples of that length that fit), and the *head* (the
    whole read, capped by the page size). Only the remaining candidates are shuffled, grouped by file and fully compared.
    """
    size = max(BLOCK_SPAN(lines.sparkSession) // 256, 2)
    require_positive(min_length=min_length)
    widths = [
        min_length << level for level in range(max(size // min_length, 1).bit_length())
    ]
    probes = reads.filter(
        rf"sequence RLIKE r'\A[ACGTacgt]{{{min_length},}}+\z'"
    ).selectExpr("line_id", f"{upper_bases('sequence')} AS probe")
    probe_hashes = checkpoint(_probe_prefix_hashes(probes, widths))
    # No prefix is longer than a page, so this table's size is bounded regardless of the number of reads.
    prefix_lengths = checkpoint(
        probe_hashes.select(*(f"{prefix}_length" for prefix in _PREFIXES)).distinct()
    )
    max_head_length = prefix_lengths.agg(F.max("head_length")).first()[0] or min_length
    pages = checkpoint(paginate(clean_lines(lines), FILE, max_head_length, size))

    # Reads with a maximum-length head may extend past a page, so keep their positions separate and fetch the text later.
    is_short_probe = f"head_length < {widths[-1]}"
    candidates = checkpoint(
        _find_candidate_positions(pages, probe_hashes, prefix_lengths, min_length, size)
        .groupBy(
            "file_name",
            expr(
                f"IF({is_short_probe}, string({_page_substring('head_length')}), NULL) AS probe"
            ),
            expr(f"IF({is_short_probe}, NULL, struct(head, base_offset)) AS far"),
        )
        .agg(expr("count(*) AS n"), expr("min(base_offset) AS first"))
    )
    long_candidates = candidates.filter("far IS NOT NULL").select("file_name", "far.*")
    hits = (
        candidates.filter("far IS NULL")
        .drop("far")
        .unionByName(
            _match_long_probes(
                long_candidates,
                pages,
                probe_hashes.filter(f"NOT {is_short_probe}"),
                widths[-1],
                size,
            )
        )
        .groupBy("probe")
        .agg(
            expr("sum(n) AS n"),
            expr("count(*) AS files"),
            expr("min(struct(file_name, first)) AS place"),
        )
    )
    # Materializing the hits lets adaptive query execution split the skewed partition of a heavily duplicated read.
    return probes.join(store(hits), "probe", "left").selectExpr(
        "line_id",
        "coalesce(n, 0) AS n_hits",
        "coalesce(files, 0) AS n_files",
        "place.file_name AS first_file",
        "place.first AS first_offset",
    )


def _probe_prefix_hashes(probes: DataFrame, widths: list[int]) -> DataFrame:
    """Return the hash (``whole``) and ``length`` of each ``probe``, plus the hash and length of each of its prefixes."""
    k = widths[0]
    level_expr = " + ".join(f"int(length >= {width})" for width in widths)
    lengths_df = probes.selectExpr("probe", "octet_length(probe) AS length").selectExpr(
        "*",
        f"{k} AS seed_length",
        f"shiftleft({k}, {level_expr} - 1) AS anchor_length",
        f"least(length - length % {k}, {widths[-1]}) AS stem_length",
        f"least(length, {widths[-1]}) AS head_length",
    )
    hashes = {
        prefix: expr(_prefix_hash("probe", f"{prefix}_length")) for prefix in _PREFIXES
    }
    return lengths_df.withColumns({**hashes, "whole": xxhash64("probe")}).drop("probe")


def _prefix_hash(text: str, length: str | int) -> str:
    return f"xxhash64(substr(binary({text}), 1, {length}))"


def _page_substring(length: str) -> str:
    return f"substr(page_text, base_offset - page_start + 1, {length})"


def _find_candidate_positions(
    pages: DataFrame,
    probe_hashes: DataFrame,
    prefix_lengths: DataFrame,
    k: int,
    size: int,
) -> DataFrame:
    """Find every ``base_offset`` and ``head_length`` matching a probe's ``head``, possibly with a few false positives.

    Requires no shuffle. ``prefix_lengths`` lists the lengths to try; a prefix is tested only where the previous one matches.
    """
    trimmed_pages = pages.selectExpr(
        "file_name",
        "start",
        f"substr(text, 1, {size + k - 1}) AS text",
        "start AS page_start",
        "text AS page_text",
    )
    seeds = occurrences(trimmed_pages, k).withColumns(
        {"seed": xxhash64("kmer"), "seed_length": octet_length("kmer")}
    )
    candidates = prefilter_by_keys(seeds, probe_hashes, "seed")
    for prev_prefix, prefix in pairwise(_PREFIXES):
        prev_length_column = f"{prev_prefix}_length"
        length_column = f"{prefix}_length"
        extended_df = (
            candidates.join(
                broadcast(
                    prefix_lengths.select(prev_length_column, length_column).distinct()
                ),
                prev_length_column,
            )
            .filter(f"base_offset + {length_column} <= page_start + length(page_text)")
            .withColumn(prefix, expr(f"xxhash64({_page_substring(length_column)})"))
        )
        candidates = prefilter_by_keys(extended_df, probe_hashes, prefix)
    return candidates


def _match_long_probes(
    candidates: DataFrame,
    pages: DataFrame,
    probe_hashes: DataFrame,
    head_length: int,
    size: int,
) -> DataFrame:
    """Return the hit count ``n`` and ``first`` offset per ``probe`` and file, given candidate positions of its ``head``."""
    max_lengths = probe_hashes.groupBy("head").agg(expr("max(length) AS length"))
    spans = bloom_join(candidates, max_lengths, "head").selectExpr(
        "file_name", "base_offset", "base_offset + length AS end"
    )
    candidate_texts = (
        _fetch_contexts(checkpoint(spans), pages, size)
        .withColumn("head", expr(_prefix_hash("context", head_length)))
        .join(probe_hashes.select("head", "length").distinct(), "head")
        .filter("length <= octet_length(context)")
        .selectExpr("file_name", "n", "first", "left(context, length) AS probe")
    )
    return (
        prefilter_by_keys(
            candidate_texts.withColumn("whole", xxhash64("probe")),
            probe_hashes,
            "whole",
        )
        .groupBy("probe", "file_name")
        .agg(expr("sum(n) AS n"), expr("min(first) AS first"))
    )


def _fetch_contexts(spans: DataFrame, pages: DataFrame, size: int) -> DataFrame:
    """Fetch the ``context`` from ``base_offset`` to ``end`` (or end of file), with its count ``n`` and ``first`` offset.

    Pages that no span overlaps are dropped before the shuffle, and identical texts contained in a page are
    deduplicated. Only spans that cross page boundaries are reassembled from slices.
    """
    page_key = xxhash64("page", "file_name")
    span_pages = spans.withColumn(
        "page", expr(f"explode(sequence(base_offset div {size}, (end - 1) div {size}))")
    )
    matched_pages = prefilter_by_keys(
        pages.withColumn("key", page_key),
        span_pages.select(page_key.alias("key")),
        "key",
    ).drop("key")
    slices = checkpoint(
        span_pages.join(matched_pages.hint("merge"), ["page", "file_name"])
        .selectExpr("*", "greatest(base_offset, start) AS at")
        .selectExpr(
            "*",
            f"string(substr(text, at - start + 1, least(end, start + {size}) - at)) AS cut",
        )
        .selectExpr(
            "*",
            "IF(length(cut) < end - base_offset, struct(base_offset, end, at), NULL) AS part",
        )
        .groupBy("file_name", "cut", "part")
        .agg(expr("count(*) AS n"), expr("min(base_offset) AS first"))
    )
    reassembled_df = (
        slices.filter("part IS NOT NULL")
        .groupBy("file_name", "first", "part.end")
        .agg(expr(f"{_ordered_concat('part.at', 'cut')} AS cut"), expr("1L AS n"))
    )
    return (
        slices.filter("part IS NULL")
        .drop("part")
        .unionByName(reassembled_df.drop("end"))
        .withColumnRenamed("cut", "context")
    )


def _ordered_concat(position: str, text: str) -> str:
    """Return a SQL aggregate that concatenates a bounded number of strings in ``position`` order."""
    return f"concat_ws('', sort_array(collect_list(struct({position}, {text} AS piece))).piece)"


def _group_by_kmer(
    texts: list[bytes], starts: np.ndarray, k: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the text index, the k-mer and its offsets for each distinct k-mer of each text."""
    lengths = np.fromiter(map(len, texts), np.int64)
    ends = np.cumsum(lengths)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(b"".join(texts), np.uint8), k
    )
    text_ids = np.repeat(np.arange(len(texts)), lengths - k + 1)
    positions = np.arange(len(text_ids)) + text_ids * (k - 1)
    raw_kmers = pa.Array.from_buffers(
        pa.binary(k), len(windows), [None, pa.py_buffer(np.stack(windows.T, axis=1))]
    )
    encoded = raw_kmers.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )[positions]
    order = np.argsort(codes, kind="stable")
    codes, text_ids = codes[order], text_ids[order]
    group_starts = np.flatnonzero(
        np.append(True, (codes[1:] != codes[:-1]) | (text_ids[1:] != text_ids[:-1]))
    )
    offsets = positions[order] + (starts - ends + lengths)[text_ids]
    kmers = encoded.dictionary.take(codes[group_starts]).cast(pa.string())
    return (
        text_ids[group_starts],
        kmers,
        pa.ListArray.from_arrays(
            np.append(group_starts, len(order)).astype(np.int32), offsets
        ),
    )
