"""Queries on ``fasta_lines`` (raw FASTA file lines) and ``posting_lines`` (k-mer indexes in text format)."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.jobs.postings import StoredIndex, deduplicate_occurrences, load_index
from strandfront.jobs.sequences import build_index, build_paged_index, clean_files
from strandfront.operators import kmers
from strandfront.operators.postings import index_differences, with_merge_outcome
from strandfront.plans.lineage import new_scratch_path
from strandfront.sources.postings import parse_index_lines
from strandfront.sources.reads import parse_reads
from strandfront.sources.tables import read_table, stream_table
from strandfront.streaming.counts import KmerCounts


def kmer_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write an inverted index of 3-mer offsets per file."""
    return kmers.build_posting_lists(
        build_index(_lines(spark, folder), new_scratch_path(spark, "index"))
    )


def kmer_index_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write one index record per 3-mer with its offsets in all files, and return the per-file entries."""
    return kmers.map_entries(
        build_index(_lines(spark, folder), new_scratch_path(spark, "index"), form="map")
    )


def kmer_index_legacy_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 3-mer index with each line's trailing bases counted twice, to match legacy index offsets."""
    return kmers.build_posting_lists(
        build_index(
            _lines(spark, folder), new_scratch_path(spark, "index"), legacy_carry=True
        )
    )


def kmer_index_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Index each FASTA record separately, so that no 3-mer spans two sequences."""
    postings_df = kmers.build_posting_lists(
        kmers.record_segments(_lines(spark, folder), 3)
    )
    return postings_df.select(
        "file_name", "record_no", "kmer", "record_name", "freq", "offsets"
    )


def kmer_index_paged(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 3-mer index in pages of 4,096 offsets, so that row size is bounded regardless of sequence length."""
    return build_paged_index(_lines(spark, folder), new_scratch_path(spark, "index"))


def fasta_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write each FASTA file with headers and non-base characters removed, and return the cleaned lines."""
    return clean_files(_lines(spark, folder), new_scratch_path(spark, "cleaned"))


def kmer_frequency(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Count the occurrences of each k-mer across all files."""
    return kmers.kmer_frequency(kmers.sequence_pages(_lines(spark, folder), k), k)


def kmer_gaps(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return each k-mer occurrence with its distance from that k-mer's previous occurrence in the same file."""
    return kmers.kmer_gaps(kmers.sequence_pages(_lines(spark, folder), k), k)


def distinct_kmers_approx(spark: SparkSession, folder: str, k: int = 21) -> DataFrame:
    """Estimate the distinct count of long k-mers per file and overall, to size an index before building it."""
    return kmers.estimate_distinct_kmers(
        kmers.sequence_pages(_lines(spark, folder), k), k
    )


def index_sequence_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact matches in the FASTA files for each read in ``read_lines``."""
    reads_df, _ = parse_reads(read_table(spark, folder, "read_lines"))
    return kmers.locate_reads(_lines(spark, folder), reads_df)


def kmer_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update per-file 3-mer counts from a stream of FASTA lines."""
    streaming_counts = KmerCounts(spark, new_scratch_path(spark, "kmer-counts"))
    streaming_counts.follow(stream_table(spark, folder, "fasta_lines"))
    return streaming_counts.table.read()


def index_text_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the primary and replica indexes from text and load them into a typed table."""
    entries_df = load_index(
        _read_posting_lines(spark, folder, "primary", "replica"),
        new_scratch_path(spark, "entries"),
    )
    return entries_df.select(
        "line_id", "entry_no", *entries_df.drop("line_id", "entry_no").columns
    )


def occurrence_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the k-mer occurrences in the delta lines."""
    return deduplicate_occurrences(
        _read_posting_lines(spark, folder, "delta"),
        new_scratch_path(spark, "occurrences"),
    )


def index_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the primary index, upsert the delta occurrences, and return each posting list with its merge outcome."""
    index = StoredIndex(spark, new_scratch_path(spark, "index"))
    index.merge_index_lines(_read_posting_lines(spark, folder, "primary"))
    pre_merge_df = index.segments.read()
    index.merge_occurrence_lines(_read_posting_lines(spark, folder, "delta"))
    return with_merge_outcome(
        pre_merge_df, kmers.build_posting_lists(index.segments.read())
    )


def index_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posting lists that differ between the primary and replica indexes."""
    primary_df, replica_df = (
        parse_index_lines(_read_posting_lines(spark, folder, origin))[0]
        for origin in ("primary", "replica")
    )
    return index_differences(primary_df, replica_df)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fasta_lines")


def _read_posting_lines(spark: SparkSession, folder: str, *origins: str) -> DataFrame:
    lines_df = read_table(spark, folder, "posting_lines")
    return lines_df.filter(lines_df.origin.isin(*origins))
