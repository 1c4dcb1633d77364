"""Word and triplet count queries over the ``documents`` and ``read_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.jobs.counting import count_triplets, count_words
from strandfront.operators.counting import text_lines
from strandfront.plans.lineage import new_scratch_path
from strandfront.plans.tasks import ensure_parallelism
from strandfront.sources.tables import read_table, stream_table
from strandfront.streaming.counts import WordCounts


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lowercased, space-separated words in all documents and write the counts."""
    text_df = ensure_parallelism(read_table(spark, folder, "documents").select("text"))
    return count_words(text_lines(text_df), new_scratch_path(spark, "words"))


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Update word counts incrementally from a stream of documents."""
    word_counts = WordCounts(spark, new_scratch_path(spark, "word-counts"))
    word_counts.follow(
        ensure_parallelism(
            stream_table(spark, folder, "documents"),
            read_table(spark, folder, "documents"),
        )
    )
    return word_counts.table.read()


def triplet_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the overlapping triplets (3-mers) in the raw reads per chromosome and write the counts."""
    return count_triplets(
        read_table(spark, folder, "read_lines"), new_scratch_path(spark, "triplets")
    )
