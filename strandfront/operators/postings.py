"""K-mer index maintenance: merging in new occurrences and comparing replicas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from strandfront.functions.text import lower_short_text
from strandfront.plans.limits import BLOCK_SPAN

SEGMENT_KEYS = ("kmer", "file_name", "page")
# Number of offsets a stored segment covers. It is fixed because all merges into a table must use the same value.
STORED_PAGE_SIZE = BLOCK_SPAN.default // 16


def explode_occurrences(entries_df: DataFrame) -> DataFrame:
    """Explode each entry's ``offsets`` into one row per ``base_offset``."""
    return entries_df.withColumn("base_offset", explode("offsets")).drop("offsets")


def distinct_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Deduplicate occurrences, adding the ``n_copies`` and ``first_line_id`` of each."""
    return occurrences_df.groupBy("kmer", "file_name", "base_offset").agg(
        expr("count(*) AS n_copies"), expr("min(line_id) AS first_line_id")
    )


def build_segments(occurrences_df: DataFrame) -> DataFrame:
    """Group occurrences by ``SEGMENT_KEYS`` and collect their distinct ``offsets`` in ascending order."""
    return (
        occurrences_df.withColumn("page", expr(f"base_offset div {STORED_PAGE_SIZE}"))
        .groupBy(*SEGMENT_KEYS)
        .agg(expr("sort_array(collect_set(base_offset)) AS offsets"))
    )


def merge_changed_segments(index_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the segments to upsert: those that ``incoming_df`` creates or extends, merged with the existing offsets."""
    return (
        incoming_df.join(
            index_df.withColumnRenamed("offsets", "known"), list(SEGMENT_KEYS), "left"
        )
        .filter("known IS NULL OR size(array_except(offsets, known)) > 0")
        .selectExpr(
            *SEGMENT_KEYS,
            "coalesce(sort_array(array_union(offsets, known)), offsets) AS offsets",
        )
    )


def with_merge_outcome(
    previous_segments_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Add the ``outcome`` of each merged posting list by comparing it with the pre-merge segments."""
    previous_sizes_df = previous_segments_df.groupBy("kmer", "file_name").agg(
        expr("sum(size(offsets)) AS known")
    )
    outcome_sql = "CASE WHEN known IS NULL THEN 'inserted' WHEN known < freq THEN 'updated' ELSE 'unchanged' END"
    return postings_df.join(
        previous_sizes_df, ["kmer", "file_name"], "left"
    ).selectExpr(*postings_df.columns, f"{outcome_sql} AS outcome")


def index_differences(primary_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return the k-mers and lower-cased file names whose offsets, including duplicates, differ between two indexes.

    Counts are compared per offset, so no posting list is ever materialized.
    """
    entry_exprs = ["kmer", f"{lower_short_text('file_name')} AS file_name", "offsets"]
    combined_df = primary_df.selectExpr(*entry_exprs, "1 AS own").union(
        replica_df.selectExpr(*entry_exprs, "0 AS own")
    )
    difference_sql = "CASE 0 WHEN n_replica THEN 'only_primary' WHEN n_primary THEN 'only_replica' ELSE 'offsets' END"
    return (
        explode_occurrences(combined_df)
        .groupBy("kmer", "file_name", "base_offset")
        .agg(expr("sum(own) AS here"), expr("sum(1 - own) AS there"))
        .groupBy("kmer", "file_name")
        .agg(
            *map(
                expr,
                [
                    "sum(here) AS n_primary",
                    "sum(there) AS n_replica",
                    "any(here != there) AS differs",
                ],
            )
        )
        .filter("differs")
        .selectExpr(
            "kmer",
            "file_name",
            "n_primary",
            "n_replica",
            f"{difference_sql} AS difference",
        )
    )
