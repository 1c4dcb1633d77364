"""Parsers for k-mer index text formats. Each returns the parsed rows and the rejected lines."""

from pyspark.sql import DataFrame

from strandfront.functions.text import ascii_upper

_LETTERS = "[A-Za-z]++"
_NUMBER = "[0-9]{1,18}+"
_FILE = "[^:;>]+"
_ENTRY_PATTERN = f"{_FILE}->{_NUMBER}(?:,{_NUMBER})*+"
# key<tab>kmer:freq:[file->o1,o2;file2->o3 (no closing bracket)
_INDEX_LINE_PATTERN = rf"r'\A{_LETTERS}\t{_LETTERS}:{_NUMBER}:\[{_ENTRY_PATTERN}(?:;{_ENTRY_PATTERN})*+\z'"
# kmer:freq:file:offset (spaces are allowed around each field)
_OCCURRENCE_LINE_PATTERN = (
    rf"r'\A *+{_LETTERS} *+: *+{_NUMBER} *+: *+{_FILE}: *+{_NUMBER} *+\z'"
)


def parse_index_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each map-format ``line`` into one row per entry, passing other columns through.

    Offsets are sorted ascending and not deduplicated. ``freq_matches`` is true if ``stated_freq``
    equals the total number of offsets in the line.
    """
    is_valid = f"line RLIKE {_INDEX_LINE_PATTERN}"
    passthrough_cols = lines.drop("line").columns
    entries = (
        lines.filter(is_valid)
        .selectExpr(*passthrough_cols, "split(line, ':') AS fields")
        .selectExpr(
            *passthrough_cols,
            ascii_upper(r"substring_index(get(fields, 0), '\t', -1)") + " AS kmer",
            "try_cast(get(fields, 1) AS long) AS stated_freq",
            "transform(split(substr(get(fields, 2), 2), ';'), entry -> struct(substring_index(entry, '->', 1) AS name, "
            "try_cast(split(substring_index(entry, '>', -1), ',') AS array<long>) AS offsets)) AS entries",
        )
        .selectExpr("*", "size(flatten(entries.offsets)) = stated_freq AS freq_matches")
        .selectExpr("*", "posexplode(entries) AS (entry_no, entry)")
        .selectExpr(
            *passthrough_cols,
            "entry_no",
            "kmer",
            "entry.name AS file_name",
            "sort_array(entry.offsets) AS offsets",
            "stated_freq",
            "freq_matches",
        )
    )
    return entries, lines.filter(f"({is_valid}) IS NOT TRUE")


def parse_occurrence_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each ``line`` into ``kmer``, ``file_name`` and ``base_offset``, passing other columns through."""
    is_valid = f"line RLIKE {_OCCURRENCE_LINE_PATTERN}"
    passthrough_cols = lines.drop("line").columns
    occurrences = (
        lines.filter(is_valid)
        .selectExpr(*passthrough_cols, "split(line, ':') AS fields")
        .selectExpr(
            *passthrough_cols,
            f"{ascii_upper('trim(get(fields, 0))')} AS kmer",
            "trim(get(fields, 2)) AS file_name",
            "try_cast(get(fields, 3) AS long) AS base_offset",
        )
    )
    return occurrences, lines.filter(f"({is_valid}) IS NOT TRUE")
