"""Counting jobs. Each fails if ``output`` already exists and publishes it only on completion."""

from pyspark.sql import DataFrame

from strandfront.operators.counting import triplet_counts, word_counts
from strandfront.plans.lineage import checkpoint
from strandfront.sinks.quarantine import raise_if_rejected, write_quarantine
from strandfront.sources.reads import parse_reads
from strandfront.storage import publishing


def count_words(lines: DataFrame, output: str) -> DataFrame:
    """Write word counts as ``word<tab>n`` lines, and return the counts."""
    with publishing(lines.sparkSession, output) as staging:
        counts = checkpoint(word_counts(lines))
        counts.selectExpr(r"concat(word, '\t', n)").write.text(staging)
    return counts


def count_triplets(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write triplet counts as ``chromosome_triplet<tab>n`` lines, and return the counts.

    Lines without a sequence field are quarantined, or fail the job in ``strict`` mode.
    """
    reads, rejected = parse_reads(lines)
    with publishing(lines.sparkSession, output) as staging:
        if strict:
            raise_if_rejected(rejected)
        counts = checkpoint(triplet_counts(reads))
        counts.selectExpr(r"concat(chromosome, '_', triplet, '\t', n)").write.text(
            staging
        )
        write_quarantine(rejected, staging)
    return counts
