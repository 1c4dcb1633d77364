"""Read plain text files into DataFrames with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    substring_index,
)

from strandfront.plans.ordering import window_across_blocks, sum_before

# Spark reports paths as URIs. Escape plus signs first, or ``url_decode`` would turn them into spaces.
_FILE_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def decode_path_segment(segment: str) -> str:
    """Return SQL that decodes a percent-encoded path segment written by this library."""
    return f"IF({segment} = '%', '', coalesce(try_url_decode(replace({segment}, '+', '%2B')), {segment}))"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read ``paths`` as ``file_path`` and ``line``, for jobs that do not depend on line order."""
    return _scan(spark, paths).selectExpr(
        f"{_FILE_PATH_EXPR} AS file_path", "value AS line"
    )


def read_ordered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like ``read_lines``, but add each line's zero-based ``line_no`` and its ``byte_offset``.

    Files are read in splits. Lines are numbered within each split and then offset by the cumulative size
    of the preceding splits, so no task has to read a whole file.
    """
    # Split on line feeds only, so carriage returns stay in the text and count toward byte offsets.
    lines = _scan(spark, paths, lineSep="\n").selectExpr(
        f"{_FILE_PATH_EXPR} AS file_path",
        "_metadata.file_block_start AS split",
        r"explode(split(concat(value, '\n'), r'(?<=\r)(?!\n)')) AS ended",
    )
    split_sizes = lines.groupBy("file_path", "split").agg(
        expr("count(*) AS lines"), expr("sum(octet_length(ended)) AS bytes")
    )
    split_offsets = window_across_blocks(
        split_sizes,
        ["file_path"],
        "split",
        first_line=sum_before("lines"),
        first_byte=sum_before("bytes"),
    )
    split_window = (
        "(PARTITION BY file_path, split ORDER BY arrival ROWS UNBOUNDED PRECEDING)"
    )
    return (
        lines.withColumn("arrival", monotonically_increasing_id())
        .join(split_offsets, ["file_path", "split"])
        .selectExpr(
            "file_path",
            f"first_line + count(*) OVER {split_window} - 1 AS line_no",
            f"first_byte + sum(octet_length(ended)) OVER {split_window} - octet_length(ended) AS byte_offset",
            r"trim(TRAILING '\r\n' FROM ended) AS line",
        )
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` with a zero-based ``line_id`` that is consecutive across all files, ordered by path."""
    lines = read_ordered_lines(spark, paths)
    line_counts = lines.groupBy(lit(0).alias("input"), "file_path").count()
    file_offsets = window_across_blocks(
        line_counts, ["input"], "file_path", first=sum_before("count")
    )
    return lines.join(file_offsets, "file_path").selectExpr(
        "first + line_no AS line_id", "line"
    )


def read_sequence_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read FASTA files as ``file_name``, ``byte_offset`` and ``line``.

    File names identify sequences, so they must be unique.
    """
    files = spark.read.load(
        list(map(str, paths)), "binaryFile", recursiveFileLookup=True
    )
    for duplicate_name, _ in (
        files.groupBy(substring_index("path", "/", -1))
        .count()
        .filter("count > 1")
        .take(1)
    ):
        raise ValueError(f"several input files are named {duplicate_name}")
    return read_ordered_lines(spark, paths).selectExpr(
        "substring_index(file_path, '/', -1) AS file_name", "byte_offset", "line"
    )


def _scan(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    return spark.read.text(
        [str(path) for path in paths], recursiveFileLookup=True, **options
    )
