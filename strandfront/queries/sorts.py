"""Queries on ``sort_records``, the binary input and output records of sort jobs."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.jobs.sorts import (
    export_records,
    sort_jobs,
    write_record_differences,
    write_validation_report,
)
from strandfront.operators import sort_checks
from strandfront.plans.groups import join_group_summary
from strandfront.plans.lineage import checkpoint, new_scratch_path
from strandfront.sources.records import read_record_tree
from strandfront.sources.tables import read_table


def sort_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each job's output matches its input and is correctly sorted and partitioned."""
    return write_validation_report(
        read_table(spark, folder, "sort_records"), new_scratch_path(spark, "validation")
    )


def sort_validation_deep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that are missing, extra or modified in a job's output compared with its input."""
    return write_record_differences(
        read_table(spark, folder, "sort_records"), new_scratch_path(spark, "validation")
    )


def sort_file_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics for each output file, including whether its key range follows the previous file's."""
    return sort_checks.file_statistics(read_table(spark, folder, "sort_records"))


def sort_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output records whose key sorts before the previous key in the same file."""
    return sort_checks.order_violations(read_table(spark, folder, "sort_records"))


def partition_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that were written to the wrong partition file."""
    return sort_checks.partition_violations(read_table(spark, folder, "sort_records"))


def sort_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sort each job's input into its original number of output files, validate them, and return their contents."""
    records_df = read_table(spark, folder, "sort_records")
    file_counts_df = checkpoint(sort_checks.file_counts(records_df))
    sorted_df = sort_checks.sorted_contents(
        sort_jobs(records_df, file_counts_df, new_scratch_path(spark, "sorted"))
    )
    columns = (
        "job_id",
        "rec_key",
        "rec_value",
        "n_files",
        "file_name",
        "key_pos",
        "n_copies",
    )
    return join_group_summary(sorted_df, file_counts_df, ["job_id"]).select(*columns)


def record_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export all records as SequenceFiles, cycling through the three compression types by job ID, and read them back."""
    output_path = new_scratch_path(spark, "records")
    compression_expr = "elt(int(pmod(job_id, 3)) + 1, 'none', 'record', 'block')"
    export_records(
        read_table(spark, folder, "sort_records"), output_path, compression_expr
    )
    return read_record_tree(spark, output_path)
