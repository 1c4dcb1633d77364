"""Word counts for text and triplet (3-mer) counts for sequencing reads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.functions.text import LINE_END_PATTERN, unicode_lower


def text_lines(texts: DataFrame) -> DataFrame:
    """Split each ``text`` into one row per ``line``. A trailing line terminator does not add an empty line."""
    return texts.selectExpr(f"split(text, {LINE_END_PATTERN}) AS lines").selectExpr(
        "explode(IF(element_at(lines, -1) = '', slice(lines, 1, size(lines) - 1), lines)) AS line"
    )


def tokens(lines: DataFrame) -> DataFrame:
    """Split each line on spaces into one row per lowercased ``word``.

    Empty tokens are kept, except at the end of a line; an empty line yields one empty token.
    """
    word_expr = f"explode(split({unicode_lower('rtrim(line)')}, ' ')) AS word"
    return lines.filter("line = '' OR rtrim(line) != ''").selectExpr(word_expr)


def word_counts(lines: DataFrame) -> DataFrame:
    """Return the count ``n`` of each lowercased ``word``."""
    return tokens(lines).groupBy("word").agg(expr("count(*) AS n"))


def triplet_counts(reads: DataFrame) -> DataFrame:
    """Return the count ``n`` of each overlapping three-character substring of ``sequence``, per ``chromosome``."""
    # Indexing into a string scans it from the start. A fixed-width encoding allows direct access by byte offset.
    return (
        reads.filter("length(sequence) >= 3")
        .selectExpr("chromosome", "encode(sequence, 'UTF-32') AS wide")
        .selectExpr("*", "explode(sequence(1, length(wide) - 11, 4)) AS at")
        .groupBy("chromosome", expr("substr(wide, at, 12) AS triplet"))
        .count()
        .selectExpr(
            "chromosome",
            "decode(concat(X'0000FEFF', triplet), 'UTF-32') AS triplet",
            "count AS n",
        )
    )
