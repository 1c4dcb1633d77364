"""Jobs that load and maintain stored k-mer indexes. Malformed lines are quarantined, or raise in ``strict`` mode."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.operators.postings import (
    distinct_occurrences,
    explode_occurrences,
    merge_changed_segments,
    build_segments,
)
from strandfront.plans.lineage import checkpoint
from strandfront.sinks.quarantine import (
    QUARANTINE_FOLDER,
    raise_if_rejected,
    write_quarantine,
)
from strandfront.sinks.ranged_tables import RangePartitionedTable
from strandfront.sinks.tables import StoredTable
from strandfront.sources.postings import parse_index_lines, parse_occurrence_lines
from strandfront.storage import publishing


def load_index(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write the entries of a map-format index as a typed table, and return it."""
    return _publish_table(*parse_index_lines(lines), output, strict)


def deduplicate_occurrences(
    lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Parse and deduplicate occurrence lines, write the result as a typed table, and return it."""
    occurrences, rejected = parse_occurrence_lines(lines)
    return _publish_table(distinct_occurrences(occurrences), rejected, output, strict)


class StoredIndex:
    """An index stored as a table of segments. Merges are atomic and idempotent.

    Segments are range-partitioned by file and page, so a merge reads and rewrites only the affected ranges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "kmer string, file_name string, page long, offsets array<long>"
        self.segments = RangePartitionedTable(
            spark, f"{folder}/segments", schema, ["file_name", "page", "kmer"]
        )
        self.rejected = StoredTable(
            spark, f"{folder}/{QUARANTINE_FOLDER}", "line string"
        )

    def merge_index_lines(self, lines: DataFrame, strict: bool = False) -> None:
        entries, rejected = parse_index_lines(lines)
        self._merge(explode_occurrences(entries), rejected, strict)

    def merge_occurrence_lines(self, lines: DataFrame, strict: bool = False) -> None:
        self._merge(*parse_occurrence_lines(lines), strict)

    def _merge(self, occurrences: DataFrame, rejected: DataFrame, strict: bool) -> None:
        if strict:
            raise_if_rejected(rejected)
        newly_rejected = rejected.join(self.rejected.read(), "line", "left_anti")
        self.rejected.append(self.rejected.next_version(), newly_rejected)
        incoming = checkpoint(build_segments(occurrences))
        self.segments.merge(
            self.segments.next_version(),
            merge_changed_segments(self.segments.read_near(incoming), incoming),
        )


def _publish_table(
    df: DataFrame, rejected: DataFrame, output: str, strict: bool
) -> DataFrame:
    spark = df.sparkSession
    with publishing(spark, output) as staging:
        if strict:
            raise_if_rejected(rejected)
        df.write.parquet(staging)
        write_quarantine(rejected, staging)
    return spark.read.schema(df.schema).parquet(str(output))
