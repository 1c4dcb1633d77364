"""Find, format and replace text spans using only SQL functions.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive), both 0-based code point offsets.
All functions run in near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from strandfront.llm.columns import let


def regex_match_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each span includes the matched ``value`` and ``before``, up to ``context`` preceding characters since the last match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            lambda end, i: struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(context)).alias("before"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: let(
            when(F.size(matches) > 0, split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function, doubling the stride each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan_levels(size: Column) -> Column:
        return sequence(lit(0), F.length(F.bin(size)) - 1)

    return let(
        values, lambda items: aggregate(scan_levels(F.size(items)), items, scan_step)
    )


def listing(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so that a leading U+FEFF in the slice is not consumed as one.
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), span.replacement),
            )

        suffix = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(matches: Column) -> Column:
        sortable_spans = transform(
            matches,
            lambda span: struct(span.start, -span.end, span.end, replacement(span)),
        ).cast("array<struct<start: int, order: int, end: int, replacement: string>>")
        # UTF-32 is fixed-width, so slicing by offset needs no scan from the start of the text.
        return let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                sort_array(sortable_spans),
                lambda ordered: let(
                    prefix_scan(ordered.end, greatest),
                    lambda ends: rebuild_text(utf32, ordered, ends),
                ),
            ),
        )

    return let(
        spans,
        lambda matches: when(
            F.size(matches) > 0, apply_replacements(matches)
        ).otherwise(text),
    )
