"""Sequence indexing and cleaning jobs. Each fails if ``output`` exists and publishes it only on completion."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from strandfront.operators.kmers import (
    clean_lines,
    index_pages,
    index_segments,
    sequence_pages,
)
from strandfront.plans.lineage import store
from strandfront.sinks.files import file_path, section_expr, write_files
from strandfront.sinks.index_text import TEXT_FORMATS, write_index_text
from strandfront.storage import publishing

INDEX_FORMS = (*TEXT_FORMATS, "table")


def build_index(
    lines: DataFrame,
    output: str,
    k: int = 3,
    form: str = "per-file",
    legacy_carry: bool = False,
) -> DataFrame:
    """Write the positions of every k-mer in one of the ``INDEX_FORMS``, and return the index segments."""
    with publishing(lines.sparkSession, output) as staging:
        observation = Observation()
        segments = index_segments(sequence_pages(lines, k, legacy_carry), k)
        segments = store(
            segments.observe(
                observation, expr("coalesce(sum(size(offsets)), 0) AS offsets")
            )
        )
        if form == "table":
            segments.write.parquet(staging)
        else:
            write_index_text(
                segments,
                staging,
                form,
                at_most=observation.get.get("offsets", math.inf),
            )
    return segments


def build_paged_index(
    lines: DataFrame, output: str, k: int = 3, page_width: int = 4096
) -> DataFrame:
    """Write and return the ``index_pages`` table, whose row size is bounded regardless of sequence length."""
    with publishing(lines.sparkSession, output) as staging:
        pages = index_pages(lines, k, page_width)
        pages.write.parquet(staging)
    return lines.sparkSession.read.schema(pages.schema).parquet(str(output))


def clean_files(
    lines: DataFrame,
    output: str,
    compression: str | None = None,
    as_table: bool = False,
) -> DataFrame:
    """Write each input file as ``>``, its name and all its bases, with no separators. Returns the cleaned lines.

    If ``as_table`` is set, the cleaned lines are written as Parquet instead.
    """
    cleaned = clean_lines(lines)
    with publishing(lines.sparkSession, output) as staging:
        if as_table:
            cleaned.write.parquet(staging, compression=compression)
        else:
            headers = lines.selectExpr(
                "file_name", "-1L", "concat('>', file_name)"
            ).distinct()
            position_exprs = (
                file_path("file_name"),
                section_expr(lines, "byte_offset"),
                "byte_offset",
            )
            fragments = cleaned.select("file_name", "byte_offset", "bases").union(
                headers
            )
            write_files(
                fragments.selectExpr(*position_exprs, "bases AS text"),
                staging,
                ["byte_offset"],
                compression=compression,
            )
    return cleaned
