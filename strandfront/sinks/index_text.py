"""Write a k-mer index in either text format directly from its segments, without materializing whole lines."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.plans.limits import SECTION_BYTES
from strandfront.plans.lineage import broadcast_if_small, checkpoint
from strandfront.plans.ordering import lag_value, with_window_columns, sum_before
from strandfront.plans.tasks import spread
from strandfront.sinks.files import section_expr, write_files, write_sorted_files

# Maps each format to the key columns of a line and the SQL for the prefix before its first offset.
TEXT_FORMATS = {
    # kmer:file<tab>freq:o1,o2
    "per-file": (
        ["kmer", "file_name"],
        r"concat(kmer, ':', file_name, '\t', freq, ':')",
    ),
    # kmer<tab>kmer:freq:[file->o1,o2;file2->o3 (no closing bracket)
    "map": (["kmer"], r"concat(kmer, '\t', kmer, ':', freq, ':[', file_name, '->')"),
}

_SEGMENT_KEY = ["kmer", "file_name", "page"]
_BYTES_PER_OFFSET = 8


def write_index_text(
    segments: DataFrame, folder: str, text_format: str, at_most: float = math.inf
) -> None:
    """Write one line per key, of any length. A line longer than one section is formatted in parallel into its own file.

    ``at_most`` is an upper bound on the total number of offsets, which lets a small index skip the scan for long lines.
    """
    key_cols, prefix_expr = TEXT_FORMATS[text_format]
    offsets_per_section = SECTION_BYTES(segments.sparkSession) // _BYTES_PER_OFFSET
    if at_most > offsets_per_section:
        offset_counts = segments.groupBy(*key_cols).agg(
            expr("sum(size(offsets)) AS freq")
        )
        long_lines = broadcast_if_small(
            offset_counts.filter(f"freq > {offsets_per_section}")
        )
        _write_long_lines(
            segments.join(long_lines, key_cols), folder, key_cols, prefix_expr
        )
        segments = segments.join(long_lines, key_cols, "left_anti")

    line_window = f"PARTITION BY {', '.join(key_cols)}"
    ordered_window = f"{line_window} ORDER BY file_name, page"
    windowed_df = spread(segments, *key_cols).selectExpr(
        "*",
        f"lag(file_name) OVER ({ordered_window}) AS file_before",
        f"lead(page) OVER ({ordered_window}) IS NULL AS is_last",
        f"sum(size(offsets)) OVER ({line_window}) AS freq",
    )
    text_df = windowed_df.sortWithinPartitions(*_SEGMENT_KEY).selectExpr(
        "format_string('part-%05d', spark_partition_id()) AS path",
        "0 AS section",
        _segment_text_expr(prefix_expr),
    )
    write_sorted_files(text_df, folder)


def _write_long_lines(
    segments: DataFrame, folder: str, key_cols: list[str], prefix_expr: str
) -> None:
    segment_sizes = checkpoint(segments.selectExpr(*_SEGMENT_KEY, "size(offsets) AS n"))
    positions = with_window_columns(
        segment_sizes,
        key_cols,
        ["file_name", "page"],
        earlier=sum_before("n"),
        file_before=lag_value("file_name"),
    )
    windowed_df = segments.join(broadcast_if_small(positions), _SEGMENT_KEY).withColumn(
        "is_last", expr("earlier + n = freq")
    )
    text_df = windowed_df.selectExpr(
        f"concat('part-', sha1(concat_ws(':', {', '.join(key_cols)}))) AS path",
        section_expr(segments, f"earlier * {_BYTES_PER_OFFSET}"),
        "earlier",
        _segment_text_expr(prefix_expr),
    )
    write_files(text_df, folder, ["earlier"])


def _segment_text_expr(prefix_expr: str) -> str:
    segment_prefix = (
        f"CASE WHEN file_before IS NULL THEN {prefix_expr} "
        "WHEN file_before = file_name THEN ',' ELSE concat(';', file_name, '->') END"
    )
    return rf"concat({segment_prefix}, array_join(offsets, ','), IF(is_last, '\n', '')) AS text"
