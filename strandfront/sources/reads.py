"""Parser for sequencing reads, one per line: a chromosome and a sequence separated by one whitespace character."""

from pyspark.sql import DataFrame

# Trailing empty fields are ignored, so a second field exists only if non-whitespace text follows a separator.
_HAS_SEQUENCE = r"line RLIKE r'\s\S'"


def parse_reads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed reads and the rejected lines, which have fewer than two fields.

    Both ``chromosome`` and ``sequence`` may be empty.
    """
    reads = (
        lines.filter(_HAS_SEQUENCE)
        .selectExpr("*", r"split(line, r'\s', 3) AS fields")
        .selectExpr(
            *lines.drop("line").columns,
            "get(fields, 0) AS chromosome",
            "get(fields, 1) AS sequence",
        )
    )
    return reads, lines.filter(f"({_HAS_SEQUENCE}) IS NOT TRUE")
